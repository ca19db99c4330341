-- include: star
SELECT CAST(3 - grouping(d.Year) - grouping(d.Quarter) - grouping(d.MonthNumber) AS INTEGER) AS Level,
       d.Year, d.Quarter, d.MonthNumber, grouping(c.CustomerCategoryName) = 1 AS IsCategoryTotal,
       c.CustomerCategoryName, CAST(sum(f.Quantity) AS BIGINT) AS Quantity,
       CAST(sum(f.SalesAmount) AS DECIMAL(29, 4)) AS SalesAmount, count(DISTINCT c.CustomerID) AS BuyingCustomers
FROM fct_orders f
LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
LEFT JOIN dim_date d ON f.DateKey = d.DateKey
GROUP BY GROUPING SETS ((), (d.Year), (d.Year, d.Quarter), (d.Year, d.Quarter, d.MonthNumber),
  (c.CustomerCategoryName), (d.Year, c.CustomerCategoryName), (d.Year, d.Quarter, c.CustomerCategoryName),
  (d.Year, d.Quarter, d.MonthNumber, c.CustomerCategoryName))
