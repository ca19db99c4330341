-- include: star
, findings AS (
  SELECT 'dim_product' AS model, 'ProductKey' AS column_name, 'not_null' AS check_name,
         (SELECT count(*) FROM dim_product WHERE ProductKey IS NULL) AS failures
  UNION ALL SELECT 'dim_product', 'ProductKey', 'unique',
         (SELECT count(*) FROM (SELECT ProductKey FROM dim_product WHERE ProductKey IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_product', 'StockItemID', 'not_null',
         (SELECT count(*) FROM dim_product WHERE StockItemID IS NULL)
  UNION ALL SELECT 'dim_customer', 'CustomerKey', 'not_null',
         (SELECT count(*) FROM dim_customer WHERE CustomerKey IS NULL)
  UNION ALL SELECT 'dim_customer', 'CustomerKey', 'unique',
         (SELECT count(*) FROM (SELECT CustomerKey FROM dim_customer WHERE CustomerKey IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customer', 'CustomerID', 'not_null',
         (SELECT count(*) FROM dim_customer WHERE CustomerID IS NULL)
  UNION ALL SELECT 'dim_customer', 'CustomerID', 'unique',
         (SELECT count(*) FROM (SELECT CustomerID FROM dim_customer WHERE CustomerID IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_date', 'DateKey', 'not_null',
         (SELECT count(*) FROM dim_date WHERE DateKey IS NULL)
  UNION ALL SELECT 'dim_date', 'DateKey', 'unique',
         (SELECT count(*) FROM (SELECT DateKey FROM dim_date WHERE DateKey IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM findings
