-- include: star
, repeated AS (
  SELECT 'dim_product' AS model, 'ProductKey' AS column_name, 'unique' AS check_name,
         CAST(ProductKey AS VARCHAR) AS value, count(*) AS occurrences
  FROM dim_product WHERE ProductKey IS NOT NULL GROUP BY ProductKey HAVING count(*) > 1
  UNION ALL SELECT 'dim_customer', 'CustomerKey', 'unique', CAST(CustomerKey AS VARCHAR), count(*)
  FROM dim_customer WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey HAVING count(*) > 1
  UNION ALL SELECT 'dim_customer', 'CustomerID', 'unique', CAST(CustomerID AS VARCHAR), count(*)
  FROM dim_customer WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING count(*) > 1
  UNION ALL SELECT 'dim_date', 'DateKey', 'unique', CAST(DateKey AS VARCHAR), count(*)
  FROM dim_date WHERE DateKey IS NOT NULL GROUP BY DateKey HAVING count(*) > 1
),
nulls AS (
  SELECT 'dim_product' AS model, 'ProductKey' AS column_name, 'not_null' AS check_name,
         count(*) FILTER (WHERE ProductKey IS NULL) AS occurrences FROM dim_product
  UNION ALL SELECT 'dim_product', 'StockItemID', 'not_null', count(*) FILTER (WHERE StockItemID IS NULL) FROM dim_product
  UNION ALL SELECT 'dim_customer', 'CustomerKey', 'not_null', count(*) FILTER (WHERE CustomerKey IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'CustomerID', 'not_null', count(*) FILTER (WHERE CustomerID IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_date', 'DateKey', 'not_null', count(*) FILTER (WHERE DateKey IS NULL) FROM dim_date
)
SELECT model, column_name, check_name, value, CAST(occurrences AS BIGINT) AS occurrences FROM repeated
UNION ALL
SELECT model, column_name, check_name, CAST(NULL AS VARCHAR), CAST(occurrences AS BIGINT) FROM nulls WHERE occurrences > 0
