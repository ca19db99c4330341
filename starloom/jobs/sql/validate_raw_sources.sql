-- Required columns of the raw tables, with their stored types in Spark's spelling.
WITH required(table_name, column_name) AS (VALUES
  ('sales_customers', 'CustomerID'), ('sales_customers', 'CustomerName'), ('sales_customers', 'WebsiteURL'),
  ('sales_customers', 'CustomerCategoryID'), ('sales_customers', 'BuyingGroupID'),
  ('sales_customer_categories', 'CustomerCategoryID'), ('sales_customer_categories', 'CustomerCategoryName'),
  ('sales_buying_groups', 'BuyingGroupID'), ('sales_buying_groups', 'BuyingGroupName'),
  ('warehouse_stock_items', 'StockItemID'), ('warehouse_stock_items', 'StockItemName'), ('warehouse_stock_items', 'Brand'),
  ('warehouse_stock_items', 'ColorID'), ('warehouse_stock_items', 'SupplierID'),
  ('warehouse_colors', 'ColorID'), ('warehouse_colors', 'ColorName'),
  ('purchasing_suppliers', 'SupplierID'), ('purchasing_suppliers', 'SupplierName'),
  ('purchasing_suppliers', 'SupplierReference'), ('purchasing_suppliers', 'SupplierCategoryID'),
  ('purchasing_supplier_categories', 'SupplierCategoryID'), ('purchasing_supplier_categories', 'SupplierCategoryName'),
  ('sales_orders', 'OrderID'), ('sales_orders', 'CustomerID'), ('sales_orders', 'OrderDate'),
  ('sales_order_lines', 'OrderID'), ('sales_order_lines', 'StockItemID'), ('sales_order_lines', 'Quantity'),
  ('sales_order_lines', 'UnitPrice')
),
stored AS (
  SELECT table_name, column_name,
         CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'INTEGER' THEN 'int'
              WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'DATE' THEN 'date'
              WHEN data_type = 'BOOLEAN' THEN 'boolean' WHEN data_type = 'DOUBLE' THEN 'double'
              ELSE lower(replace(data_type, ' ', '')) END AS found_type
  FROM information_schema.columns
)
SELECT r.table_name, r.column_name, s.found_type, s.found_type IS NOT NULL AS present
FROM required r LEFT JOIN stored s ON s.table_name = r.table_name AND s.column_name = r.column_name
