-- For each order the version that started last by its date, or else the first one.
WITH versions AS (
  SELECT DISTINCT CustomerID, ValidFrom, CustomerName, BuyingGroupID FROM sales_customers
), candidates AS (
  SELECT o.OrderID, v.ValidFrom, v.CustomerName, v.BuyingGroupID,
         CASE WHEN CAST(v.ValidFrom AS DATE) <= o.OrderDate THEN epoch_us(v.ValidFrom) END AS started
  FROM sales_orders o JOIN versions v ON o.CustomerID = v.CustomerID WHERE o.OrderDate IS NOT NULL
), in_force AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY started DESC NULLS LAST, ValidFrom) = 1
)
SELECT l.OrderLineID, o.CustomerID, f.ValidFrom AS CustomerValidFrom, f.CustomerName, f.BuyingGroupID,
       CAST(year(o.OrderDate) * 10000 + month(o.OrderDate) * 100 + day(o.OrderDate) AS BIGINT) AS DateKey,
       CAST(l.Quantity AS BIGINT) AS Quantity,
       CAST(CAST(l.UnitPrice AS DECIMAL(38, 2)) * l.Quantity AS DECIMAL(19, 4)) AS SalesAmount
FROM sales_order_lines l
LEFT JOIN sales_orders o ON l.OrderID = o.OrderID
LEFT JOIN in_force f ON l.OrderID = f.OrderID
