-- include: conventions
SELECT c.ModelName, c.ID, t.table_name, c.column_name,
       CASE WHEN EXISTS (SELECT 1 FROM edges e WHERE e.ModelName = c.ModelName AND c.ID IN (e.from_id, e.to_id))
              OR EXISTS (SELECT 1 FROM measured m WHERE m.ModelName = c.ModelName AND m.ID = c.ID)
            THEN true ELSE c.IsHidden END AS is_hidden,
       CASE WHEN d.key_column IS NOT NULL THEN c.column_name = 'Date'
            ELSE EXISTS (SELECT 1 FROM edges e WHERE e.ModelName = c.ModelName AND c.ID = e.to_id) END AS is_key
FROM named_columns c
LEFT JOIN named_tables t ON t.ModelName = c.ModelName AND t.ID = c.TableID
LEFT JOIN time_tables d ON d.ModelName = c.ModelName AND d.ID = c.TableID
