-- The raw tables with one row per id: the latest version, under the tables' own names.
sales_customers AS (
  SELECT * FROM sales_customers QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ValidFrom DESC) = 1
),
sales_customer_categories AS (
  SELECT * FROM sales_customer_categories
  QUALIFY row_number() OVER (PARTITION BY CustomerCategoryID ORDER BY ValidFrom DESC) = 1
),
sales_buying_groups AS (
  SELECT * FROM sales_buying_groups
  QUALIFY row_number() OVER (PARTITION BY BuyingGroupID ORDER BY ValidFrom DESC, BuyingGroupName DESC) = 1
),
warehouse_stock_items AS (
  SELECT * FROM warehouse_stock_items QUALIFY row_number() OVER (PARTITION BY StockItemID ORDER BY ValidFrom DESC) = 1
),
warehouse_colors AS (
  SELECT * FROM warehouse_colors QUALIFY row_number() OVER (PARTITION BY ColorID ORDER BY ValidFrom DESC) = 1
),
purchasing_suppliers AS (
  SELECT * FROM purchasing_suppliers QUALIFY row_number() OVER (PARTITION BY SupplierID ORDER BY ValidFrom DESC) = 1
),
purchasing_supplier_categories AS (
  SELECT * FROM purchasing_supplier_categories
  QUALIFY row_number() OVER (PARTITION BY SupplierCategoryID ORDER BY ValidFrom DESC) = 1
),
sales_orders AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY LastEditedWhen DESC) = 1
),
sales_order_lines AS (
  SELECT * FROM sales_order_lines QUALIFY row_number() OVER (PARTITION BY OrderLineID ORDER BY LastEditedWhen DESC) = 1
)
