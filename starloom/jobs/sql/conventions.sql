-- Display names, relationships and measures by naming convention, in DuckDB SQL for comparison.
spaced AS (
  SELECT name, array_to_string([name[i] || CASE
           WHEN i > 1 AND ((regexp_matches(name[i], '\p{Ll}') AND regexp_matches(name[i + 1], '\p{Lu}'))
                OR (regexp_matches(name[i], '\p{Lu}') AND regexp_matches(name[i + 1 : i + 2], '^\p{Lu}\p{Ll}')))
           THEN ' ' ELSE '' END for i in generate_series(1, length(name))], '') AS text
  FROM (SELECT ExplicitName AS name FROM catalog_columns
        UNION SELECT replace(replace(Name, 'fct_', ''), 'dim_', '') FROM catalog_tables)
),
display AS (SELECT name, upper(text[1]) || text[2:] AS shown FROM spaced),
named_tables AS (
  SELECT t.*, shown AS table_name, starts_with(t.Name, 'fct') AS is_fact
  FROM catalog_tables t JOIN display d ON d.name = replace(replace(t.Name, 'fct_', ''), 'dim_', '')
),
named_columns AS (SELECT c.*, shown AS column_name FROM catalog_columns c JOIN display d ON d.name = c.ExplicitName),
targets AS (
  SELECT f.ModelName, f.ID AS from_table_id, f.Ordinal AS from_ordinal, f.table_name AS from_table,
         c.ID AS from_id, c.column_name AS from_column, c.Ordinal AS from_position,
         t.ID AS to_table_id, t.table_name AS to_table
  FROM named_tables f
  JOIN named_columns c ON c.ModelName = f.ModelName AND c.TableID = f.ID
  JOIN named_tables t ON t.ModelName = f.ModelName AND ends_with(c.column_name, t.table_name || ' Key')
  WHERE f.is_fact AND ends_with(c.column_name, ' Key')
  QUALIFY row_number() OVER (PARTITION BY c.ModelName, c.ID ORDER BY t.Ordinal, t.ID) = 1
),
edges AS (
  SELECT *, row_number() OVER (PARTITION BY ModelName, from_table_id, to_table_id ORDER BY from_position, from_id) = 1
            AS is_active
  FROM (SELECT g.*, d.ID AS to_id, d.column_name AS to_column FROM targets g
        JOIN named_columns d ON d.ModelName = g.ModelName AND d.TableID = g.to_table_id
                                AND ends_with(g.from_column, d.column_name)
        QUALIFY row_number() OVER (PARTITION BY g.ModelName, g.from_id ORDER BY d.Ordinal, d.ID) = 1)
),
measured AS (
  SELECT t.ModelName, t.table_name, c.ID, c.column_name, c.ExplicitDataType IN (8, 10) AS is_money
  FROM named_tables t JOIN named_columns c ON c.ModelName = t.ModelName AND c.TableID = t.ID
  WHERE t.is_fact AND c.IsHidden = false AND NOT EXISTS (
    SELECT 1 FROM edges e WHERE e.ModelName = c.ModelName AND c.ID IN (e.from_id, e.to_id)
                                AND (e.from_table_id = t.ID OR e.from_ordinal < t.Ordinal))
),
time_tables AS (
  SELECT t.ModelName, t.ID,
         CASE WHEN EXISTS (SELECT 1 FROM named_columns c WHERE c.ModelName = t.ModelName AND c.TableID = t.ID
                                                               AND c.column_name = 'Date') THEN 'Date' END AS key_column
  FROM named_tables t WHERE t.table_name = 'Date'
)
