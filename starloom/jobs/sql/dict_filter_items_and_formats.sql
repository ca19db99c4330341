SELECT 'Calculation Items' AS dictionary_table, ModelName, ID, Name AS label
FROM catalog_calculation_items WHERE Name = 'YTD'
UNION ALL
SELECT 'Format String Definitions', f.ModelName, f.ID, f.Expression
FROM catalog_format_strings f
WHERE EXISTS (SELECT 1 FROM catalog_calculation_items i
              WHERE i.Name = 'YTD' AND i.ModelName = f.ModelName AND i.FormatStringDefinitionID = f.ID)
