-- include: star
, stats AS (
  SELECT count(*) FILTER (WHERE Date IS NULL) AS null_rows,
         (SELECT count(*) FROM (SELECT Date FROM dim_date WHERE Date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_values,
         coalesce(datediff('day', min(Date), max(Date)) + 1 - count(DISTINCT Date), 0) AS gap_days
  FROM dim_date
)
SELECT 'Date' AS table_name, 'Date' AS key_column, CAST(null_rows AS BIGINT) AS null_rows,
       CAST(repeated_values AS BIGINT) AS repeated_values, CAST(gap_days AS BIGINT) AS gap_days,
       null_rows = 0 AND repeated_values = 0 AND gap_days = 0 AS valid
FROM stats
