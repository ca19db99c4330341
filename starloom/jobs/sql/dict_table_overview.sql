WITH listed AS (SELECT ModelName, ID, Name FROM catalog_tables WHERE IsHidden = false),
belongings AS (
  SELECT ModelName, TableID, 'measure' AS kind FROM catalog_measures WHERE IsHidden = false
  UNION ALL SELECT ModelName, TableID, 'column' FROM catalog_columns WHERE IsHidden = false
  UNION ALL SELECT i.ModelName, g.TableID, 'item' FROM catalog_calculation_items i
            LEFT JOIN catalog_calculation_groups g ON g.ModelName = i.ModelName AND g.ID = i.CalculationGroupID
), placed AS (
  SELECT b.ModelName, l.ID, l.Name, b.kind FROM belongings b
  LEFT JOIN listed l ON l.ModelName = b.ModelName AND l.ID = b.TableID
  UNION ALL SELECT ModelName, ID, Name, NULL FROM listed
)
SELECT ModelName, ID, Name AS Table_Name, count(*) FILTER (kind = 'measure') AS Measure_Count,
       count(*) FILTER (kind = 'item') AS Calculation_Item_Count,
       CASE WHEN count(*) FILTER (kind = 'column') > 0 THEN '1' ELSE '0' END AS Slicer_CheckColumns
FROM placed GROUP BY ModelName, ID, Name
