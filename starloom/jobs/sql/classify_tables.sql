-- include: conventions
SELECT ModelName, ID, Name AS source_name, table_name AS display_name, is_fact FROM named_tables
