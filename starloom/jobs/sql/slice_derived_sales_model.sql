-- include: star
, facts AS (
  SELECT f.Quantity, f.SalesAmount, c.* EXCLUDE (CustomerKey), p.* EXCLUDE (ProductKey), d.* EXCLUDE (DateKey)
  FROM fct_orders f
  LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
  LEFT JOIN dim_product p ON f.ProductKey = p.ProductKey
  LEFT JOIN dim_date d ON f.DateKey = d.DateKey
), named AS (
  SELECT unnest([
    {'t': 'Customer', 'c': 'Customer ID', 'm': CAST(CustomerID AS VARCHAR)},
    {'t': 'Customer', 'c': 'Customer Name', 'm': CustomerName},
    {'t': 'Customer', 'c': 'Website URL', 'm': WebsiteURL},
    {'t': 'Customer', 'c': 'Customer Category Name', 'm': CustomerCategoryName},
    {'t': 'Customer', 'c': 'Buying Group Name', 'm': BuyingGroupName},
    {'t': 'Product', 'c': 'Stock Item ID', 'm': CAST(StockItemID AS VARCHAR)},
    {'t': 'Product', 'c': 'Product Name', 'm': ProductName},
    {'t': 'Product', 'c': 'Product Brand', 'm': ProductBrand},
    {'t': 'Product', 'c': 'Product Colour', 'm': ProductColour},
    {'t': 'Product', 'c': 'Supplier Name', 'm': SupplierName},
    {'t': 'Product', 'c': 'Supplier Reference', 'm': SupplierReference},
    {'t': 'Product', 'c': 'Supplier Category Name', 'm': SupplierCategoryName},
    {'t': 'Date', 'c': 'Date', 'm': CAST("Date" AS VARCHAR)},
    {'t': 'Date', 'c': 'Year', 'm': CAST("Year" AS VARCHAR)},
    {'t': 'Date', 'c': 'Quarter', 'm': Quarter},
    {'t': 'Date', 'c': 'Month', 'm': "Month"},
    {'t': 'Date', 'c': 'Day', 'm': CAST("Day" AS VARCHAR)},
    {'t': 'Date', 'c': 'Month Number', 'm': CAST(MonthNumber AS VARCHAR)},
    {'t': 'Date', 'c': 'Day Of Week', 'm': CAST(DayOfWeek AS VARCHAR)},
    {'t': 'Date', 'c': 'Day Of Week Name', 'm': DayOfWeekName},
    {'t': 'Date', 'c': 'Day Of Year', 'm': CAST(DayOfYear AS VARCHAR)},
    {'t': 'Date', 'c': 'Week', 'm': CAST("Week" AS VARCHAR)},
    {'t': 'Date', 'c': 'ISO Week', 'm': CAST(ISOWeek AS VARCHAR)}]) AS s, Quantity, SalesAmount
  FROM facts
), summed AS (
  SELECT s.t AS table_name, s.c AS column_name, s.m AS member,
         sum(CAST(Quantity AS DECIMAL(38, 4))) AS q, sum(CAST(SalesAmount AS DECIMAL(38, 4))) AS a
  FROM named GROUP BY ALL
)
SELECT table_name, column_name, member, '# Quantity' AS measure_name, CAST(q AS DECIMAL(38, 4)) AS value
FROM summed WHERE q IS NOT NULL
UNION ALL
SELECT table_name, column_name, member, '£ Sales Amount', CAST(a AS DECIMAL(38, 4)) FROM summed WHERE a IS NOT NULL
