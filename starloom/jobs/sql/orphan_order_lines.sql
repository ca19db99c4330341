SELECT OrderLineID, OrderID, StockItemID, Quantity
FROM sales_order_lines ol
WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.OrderID = ol.OrderID)
