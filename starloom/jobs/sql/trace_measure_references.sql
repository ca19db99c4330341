WITH found AS (
  SELECT DISTINCT ModelName, ID, Name, unnest(regexp_extract_all(
    Expression, '(?:''[^'']+''|[\p{L}\p{N}_]+)?\[[^\[\]]+\]')) AS r FROM catalog_measures
), named AS (
  SELECT DISTINCT ModelName, ID, Name, nullif(trim(split_part(r, '[', 1), ''''), '') AS table_name,
         rtrim(split_part(r, '[', 2), ']') AS referenced_name
  FROM found
)
SELECT n.ModelName, n.ID, n.Name AS measure_name, n.table_name, n.referenced_name,
       CASE WHEN n.table_name IS NULL
         THEN EXISTS (SELECT 1 FROM catalog_measures m WHERE m.ModelName = n.ModelName AND m.Name = n.referenced_name)
         ELSE EXISTS (SELECT 1 FROM catalog_tables t JOIN catalog_columns c ON c.ModelName = t.ModelName AND c.TableID = t.ID
                      WHERE t.ModelName = n.ModelName AND t.Name = n.table_name AND c.ExplicitName = n.referenced_name)
       END AS is_found
FROM named n
