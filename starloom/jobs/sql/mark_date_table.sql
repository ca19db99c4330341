-- Tables whose source name becomes 'Date' once every 'fct_' and then 'dim_' is removed
-- (such names hold no camel case to split).
WITH date_tables AS (
  SELECT ModelName, ID FROM catalog_tables
  WHERE replace(replace(Name, 'fct_', ''), 'dim_', '') IN ('Date', 'date')
)
SELECT d.ModelName, d.ID, 'Time' AS data_category,
       CASE WHEN EXISTS (SELECT 1 FROM catalog_columns c
                         WHERE c.ModelName = d.ModelName AND c.TableID = d.ID
                           AND c.ExplicitName IN ('Date', 'date')) THEN 'Date' END AS key_column
FROM date_tables d
