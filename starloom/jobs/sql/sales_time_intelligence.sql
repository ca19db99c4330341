-- include: star
, months AS (
  SELECT d.Year, d.MonthNumber, CAST(sum(f.SalesAmount) AS DECIMAL(29, 4)) AS amount
  FROM dim_date d LEFT JOIN fct_orders f ON d.DateKey = f.DateKey GROUP BY ALL
)
SELECT m.Year, m.MonthNumber, m.amount AS SalesAmount,
       (SELECT CAST(sum(x.amount) AS DECIMAL(29, 4)) FROM months x
        WHERE x.Year = m.Year AND x.MonthNumber <= m.MonthNumber) AS SalesAmountYTD,
       p.amount AS SalesAmountPriorYear,
       CAST(m.amount - p.amount AS DOUBLE) / CAST(nullif(p.amount, 0) AS DOUBLE) AS Growth
FROM months m LEFT JOIN months p ON p.Year = m.Year - 1 AND p.MonthNumber = m.MonthNumber
