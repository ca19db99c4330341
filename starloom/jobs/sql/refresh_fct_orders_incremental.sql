WITH lines AS (
  SELECT * FROM sales_order_lines QUALIFY row_number() OVER (PARTITION BY OrderLineID ORDER BY LastEditedWhen DESC) = 1
), placed AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY LastEditedWhen DESC) = 1
)
SELECT l.OrderLineID, l.OrderID, o.CustomerID, l.StockItemID,
       CAST(year(o.OrderDate) * 10000 + month(o.OrderDate) * 100 + day(o.OrderDate) AS BIGINT) AS DateKey,
       CAST(l.Quantity AS BIGINT) AS Quantity,
       CAST(CAST(l.UnitPrice AS DECIMAL(38, 2)) * l.Quantity AS DECIMAL(19, 4)) AS SalesAmount
FROM lines l LEFT JOIN placed o ON l.OrderID = o.OrderID
