WITH chosen AS (
  SELECT ModelName, ID AS TableID, Name AS Table_Name FROM catalog_tables
  WHERE IsHidden = false AND Name IN ('dim_date', 'fct_sales', 'Time Intelligence')
)
SELECT ModelName, 'Column' AS object_type, ID, Table_Name, ExplicitName AS Object_Name,
       Description AS Object_Description, CAST(NULL AS VARCHAR) AS Ordinal_Display
FROM catalog_columns JOIN chosen USING (ModelName, TableID) WHERE IsHidden = false
UNION ALL
SELECT ModelName, 'Measure', ID, Table_Name, Name, Description, NULL
FROM catalog_measures JOIN chosen USING (ModelName, TableID) WHERE IsHidden = false
UNION ALL
SELECT ModelName, 'Calculation Group', ID, Table_Name, NULL, Description, NULL
FROM catalog_calculation_groups JOIN chosen USING (ModelName, TableID)
UNION ALL
SELECT i.ModelName, 'Calculation Item', i.ID, c.Table_Name, i.Name, i.Description, CAST(i.Ordinal AS VARCHAR)
FROM catalog_calculation_items i
JOIN catalog_calculation_groups g ON g.ModelName = i.ModelName AND g.ID = i.CalculationGroupID
JOIN chosen c ON c.ModelName = g.ModelName AND c.TableID = g.TableID
