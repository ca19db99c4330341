SELECT i.ModelName, i.ID, i.CalculationGroupID, coalesce(i.FormatStringDefinitionID, -1) AS FormatStringDefinitionID,
       i.Name AS Calculation_Item_Name, i.Description AS Calculation_Item_Description, i.Expression,
       CAST(i.Ordinal AS BIGINT) AS Ordinal
FROM catalog_calculation_items i
WHERE EXISTS (
  SELECT 1 FROM catalog_calculation_groups g JOIN catalog_tables t ON t.ModelName = g.ModelName AND t.ID = g.TableID
  WHERE g.ModelName = i.ModelName AND g.ID = i.CalculationGroupID
    AND t.IsHidden = false AND t.Name IN ('Time Intelligence', 'dim_date'))
