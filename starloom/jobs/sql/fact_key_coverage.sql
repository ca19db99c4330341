-- include: star
SELECT 'CustomerKey' AS key_column, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(*) FILTER (WHERE d.CustomerKey IS NULL) AS BIGINT) AS blank_rows,
       CAST(sum(f.Quantity) FILTER (WHERE d.CustomerKey IS NULL) AS BIGINT) AS blank_quantity
FROM fct_orders f LEFT JOIN (SELECT DISTINCT CustomerKey FROM dim_customer) d ON f.CustomerKey = d.CustomerKey
UNION ALL
SELECT 'ProductKey', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE d.ProductKey IS NULL) AS BIGINT),
       CAST(sum(f.Quantity) FILTER (WHERE d.ProductKey IS NULL) AS BIGINT)
FROM fct_orders f LEFT JOIN (SELECT DISTINCT ProductKey FROM dim_product) d ON f.ProductKey = d.ProductKey
UNION ALL
SELECT 'DateKey', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE d.DateKey IS NULL) AS BIGINT),
       CAST(sum(f.Quantity) FILTER (WHERE d.DateKey IS NULL) AS BIGINT)
FROM fct_orders f LEFT JOIN (SELECT DISTINCT DateKey FROM dim_date) d ON f.DateKey = d.DateKey
