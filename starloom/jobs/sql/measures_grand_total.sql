-- include: star
SELECT CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(Quantity) AS BIGINT) AS Quantity,
       CAST(sum(SalesAmount) AS DECIMAL(29, 4)) AS SalesAmount
FROM fct_orders
