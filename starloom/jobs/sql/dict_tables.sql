SELECT ModelName, ID, Name AS Table_Name, Description AS Table_Description,
       CAST(CalculationGroupID AS BOOLEAN) AS CalculationGroupID
FROM catalog_tables WHERE IsHidden = false
