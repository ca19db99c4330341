-- The four star tables, written independently in DuckDB SQL for comparison.
-- Keys follow the natural key, ties broken by the remaining columns, NULLs first.
dim_customer AS (
  SELECT CAST(row_number() OVER (
           ORDER BY c.CustomerID NULLS FIRST, c.CustomerName NULLS FIRST, c.WebsiteURL NULLS FIRST,
                    cc.CustomerCategoryName NULLS FIRST, bg.BuyingGroupName NULLS FIRST) AS BIGINT) AS CustomerKey,
         c.CustomerID, c.CustomerName, c.WebsiteURL, cc.CustomerCategoryName, bg.BuyingGroupName
  FROM sales_customers c
  LEFT JOIN sales_customer_categories cc ON c.CustomerCategoryID = cc.CustomerCategoryID
  LEFT JOIN sales_buying_groups bg ON c.BuyingGroupID = bg.BuyingGroupID
),
dim_product AS (
  SELECT CAST(row_number() OVER (
           ORDER BY si.StockItemID NULLS FIRST, si.StockItemName NULLS FIRST, si.Brand NULLS FIRST,
                    co.ColorName NULLS FIRST, s.SupplierName NULLS FIRST, s.SupplierReference NULLS FIRST,
                    sc.SupplierCategoryName NULLS FIRST) AS BIGINT) AS ProductKey,
         si.StockItemID, si.StockItemName AS ProductName, si.Brand AS ProductBrand,
         co.ColorName AS ProductColour, s.SupplierName, s.SupplierReference, sc.SupplierCategoryName
  FROM warehouse_stock_items si
  LEFT JOIN warehouse_colors co ON si.ColorID = co.ColorID
  LEFT JOIN purchasing_suppliers s ON si.SupplierID = s.SupplierID
  LEFT JOIN purchasing_supplier_categories sc ON s.SupplierCategoryID = sc.SupplierCategoryID
),
calendar_bounds AS (
  SELECT make_date(year(min(OrderDate)), 1, 1) AS lo, make_date(year(max(OrderDate)), 12, 31) AS hi
  FROM sales_orders
),
calendar_days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM calendar_bounds WHERE lo IS NOT NULL
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS DateKey,
         d AS Date,
         CAST(year(d) AS BIGINT) AS Year,
         'Qtr ' || CAST(quarter(d) AS VARCHAR) AS Quarter,
         monthname(d) AS Month,
         CAST(day(d) AS BIGINT) AS Day,
         CAST(month(d) AS BIGINT) AS MonthNumber,
         CAST(dayofweek(d) + 1 AS BIGINT) AS DayOfWeek,
         dayname(d) AS DayOfWeekName,
         CAST(dayofyear(d) AS BIGINT) AS DayOfYear,
         CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS BIGINT) AS Week,
         CAST(weekofyear(d) AS BIGINT) AS ISOWeek
  FROM calendar_days
),
fct_orders AS (
  SELECT dc.CustomerKey, dp.ProductKey,
         CAST(year(o.OrderDate) * 10000 + month(o.OrderDate) * 100 + day(o.OrderDate) AS BIGINT) AS DateKey,
         CAST(ol.Quantity AS BIGINT) AS Quantity,
         CAST(CAST(ol.UnitPrice AS DECIMAL(38, 2)) * ol.Quantity AS DECIMAL(19, 4)) AS SalesAmount
  FROM sales_order_lines ol
  LEFT JOIN sales_orders o ON ol.OrderID = o.OrderID
  LEFT JOIN dim_customer dc ON o.CustomerID = dc.CustomerID
  LEFT JOIN dim_product dp ON ol.StockItemID = dp.StockItemID
)
