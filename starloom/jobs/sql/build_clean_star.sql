-- include: cleaned star
SELECT ol.OrderLineID, dc.CustomerKey, dp.ProductKey,
       CAST(year(o.OrderDate) * 10000 + month(o.OrderDate) * 100 + day(o.OrderDate) AS BIGINT) AS DateKey,
       CAST(ol.Quantity AS BIGINT) AS Quantity,
       CAST(CAST(ol.UnitPrice AS DECIMAL(38, 2)) * ol.Quantity AS DECIMAL(19, 4)) AS SalesAmount
FROM sales_order_lines ol
LEFT JOIN sales_orders o ON ol.OrderID = o.OrderID
LEFT JOIN dim_customer dc ON o.CustomerID = dc.CustomerID
LEFT JOIN dim_product dp ON ol.StockItemID = dp.StockItemID
