-- include: conventions
SELECT ModelName, ID, ExplicitName AS source_name, column_name AS display_name, 'None' AS summarize_by,
       CASE WHEN ExplicitDataType = 9 THEN 'yyyy-mm-dd' END AS format_string
FROM named_columns
