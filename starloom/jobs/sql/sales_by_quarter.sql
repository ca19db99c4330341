-- include: star
SELECT d.Year, d.Quarter,
       CAST(sum(f.Quantity) AS BIGINT) AS Quantity, CAST(sum(f.SalesAmount) AS DECIMAL(29, 4)) AS SalesAmount
FROM fct_orders f
LEFT JOIN dim_date d ON f.DateKey = d.DateKey
GROUP BY ALL
HAVING sum(f.Quantity) IS NOT NULL OR sum(f.SalesAmount) IS NOT NULL
