-- include: star
, g AS (
  SELECT d.Month, d.MonthNumber,
         CAST(sum(f.Quantity) AS BIGINT) AS Quantity, CAST(sum(f.SalesAmount) AS DECIMAL(29, 4)) AS SalesAmount
  FROM fct_orders f LEFT JOIN dim_date d ON f.DateKey = d.DateKey
  GROUP BY ALL
  HAVING sum(f.Quantity) IS NOT NULL OR sum(f.SalesAmount) IS NOT NULL
)
SELECT CAST(CASE WHEN MonthNumber IS NOT NULL
                 THEN (SELECT count(*) FROM g g2 WHERE g2.MonthNumber <= g.MonthNumber) END AS INTEGER) AS position,
       Month, MonthNumber, Quantity, SalesAmount
FROM g
