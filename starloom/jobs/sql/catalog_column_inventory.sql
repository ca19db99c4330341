SELECT c.ModelName AS model, c.ID AS column_id, t.Name AS table_name, t.Ordinal AS table_ordinal,
       c.ExplicitName AS column_name, c.Ordinal AS column_ordinal,
       CASE c.ExplicitDataType WHEN 2 THEN 'string' WHEN 6 THEN 'int64' WHEN 8 THEN 'double'
            WHEN 9 THEN 'dateTime' WHEN 10 THEN 'decimal' WHEN 11 THEN 'boolean' END AS data_type,
       c.IsHidden AS is_hidden
FROM catalog_columns c
LEFT JOIN catalog_tables t ON t.ModelName = c.ModelName AND t.ID = c.TableID
