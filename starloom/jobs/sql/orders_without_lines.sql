SELECT OrderID, CustomerID, OrderDate
FROM sales_orders o
WHERE NOT EXISTS (SELECT 1 FROM sales_order_lines ol WHERE ol.OrderID = o.OrderID)
