-- include: star
SELECT c.CustomerName, p.ProductName, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(sum(f.Quantity) AS BIGINT) AS Quantity, CAST(sum(f.SalesAmount) AS DECIMAL(29, 4)) AS SalesAmount
FROM fct_orders f
LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
LEFT JOIN dim_product p ON f.ProductKey = p.ProductKey
GROUP BY ALL
HAVING sum(f.Quantity) IS NOT NULL OR sum(f.SalesAmount) IS NOT NULL
