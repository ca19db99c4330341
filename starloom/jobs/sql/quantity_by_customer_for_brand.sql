-- include: star
SELECT c.CustomerName,
       CAST(sum(f.Quantity) AS BIGINT) AS Quantity, CAST(sum(f.SalesAmount) AS DECIMAL(29, 4)) AS SalesAmount
FROM fct_orders f
LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
WHERE f.ProductKey IN (SELECT ProductKey FROM dim_product WHERE ProductBrand = 'Northwave')
GROUP BY ALL
HAVING sum(f.Quantity) IS NOT NULL OR sum(f.SalesAmount) IS NOT NULL
