-- include: conventions
SELECT ModelName, table_name, CASE WHEN is_money THEN '£ ' ELSE '# ' END || column_name AS measure_name,
       'SUM(''' || table_name || '''[' || column_name || '])' AS expression,
       CASE WHEN is_money THEN '$ #,##0' ELSE '#,##0' END AS format_string, 'Total ' || column_name AS description
FROM measured
