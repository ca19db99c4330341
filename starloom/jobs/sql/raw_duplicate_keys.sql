-- Natural keys repeated in the raw tables; distinct_rows compares whole rows.
SELECT 'sales_customers' AS table_name, CAST(CustomerID AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
FROM sales_customers t WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING count(*) > 1
UNION ALL
SELECT 'sales_customer_categories' AS table_name, CAST(CustomerCategoryID AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
FROM sales_customer_categories t WHERE CustomerCategoryID IS NOT NULL GROUP BY CustomerCategoryID HAVING count(*) > 1
UNION ALL
SELECT 'sales_buying_groups' AS table_name, CAST(BuyingGroupID AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
FROM sales_buying_groups t WHERE BuyingGroupID IS NOT NULL GROUP BY BuyingGroupID HAVING count(*) > 1
UNION ALL
SELECT 'warehouse_stock_items' AS table_name, CAST(StockItemID AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
FROM warehouse_stock_items t WHERE StockItemID IS NOT NULL GROUP BY StockItemID HAVING count(*) > 1
UNION ALL
SELECT 'warehouse_colors' AS table_name, CAST(ColorID AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
FROM warehouse_colors t WHERE ColorID IS NOT NULL GROUP BY ColorID HAVING count(*) > 1
UNION ALL
SELECT 'purchasing_suppliers' AS table_name, CAST(SupplierID AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
FROM purchasing_suppliers t WHERE SupplierID IS NOT NULL GROUP BY SupplierID HAVING count(*) > 1
UNION ALL
SELECT 'purchasing_supplier_categories' AS table_name, CAST(SupplierCategoryID AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
FROM purchasing_supplier_categories t WHERE SupplierCategoryID IS NOT NULL GROUP BY SupplierCategoryID HAVING count(*) > 1
UNION ALL
SELECT 'sales_orders' AS table_name, CAST(OrderID AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
FROM sales_orders t WHERE OrderID IS NOT NULL GROUP BY OrderID HAVING count(*) > 1
UNION ALL
SELECT 'sales_order_lines' AS table_name, CAST(OrderLineID AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
FROM sales_order_lines t WHERE OrderLineID IS NOT NULL GROUP BY OrderLineID HAVING count(*) > 1
