SELECT ModelName, ID, TableID, Description AS Calculation_Group_Description
FROM catalog_calculation_groups
