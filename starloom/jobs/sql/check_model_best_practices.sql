-- include: conventions
SELECT DISTINCT ModelName, 'MODEL_SHOULD_HAVE_A_DATE_TABLE' AS rule_id, CAST(NULL AS VARCHAR) AS table_name
FROM catalog_tables WHERE ModelName NOT IN (SELECT ModelName FROM time_tables WHERE key_column IS NOT NULL)
UNION ALL
SELECT DISTINCT ModelName, 'ENSURE_TABLES_HAVE_RELATIONSHIPS', table_name FROM named_tables t
WHERE CalculationGroupID = 0 AND NOT EXISTS (
  SELECT 1 FROM edges e WHERE e.ModelName = t.ModelName AND t.table_name IN (e.from_table, e.to_table))
UNION ALL
SELECT DISTINCT a.ModelName, 'SNOWFLAKE_SCHEMA_ARCHITECTURE', a.from_table
FROM edges a JOIN edges b ON a.ModelName = b.ModelName AND a.from_table = b.to_table AND a.from_id <> b.from_id
