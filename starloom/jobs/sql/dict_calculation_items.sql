SELECT ModelName, ID, CalculationGroupID, coalesce(FormatStringDefinitionID, -1) AS FormatStringDefinitionID,
       Name AS Calculation_Item_Name, Description AS Calculation_Item_Description, Expression,
       CAST(Ordinal AS BIGINT) AS Ordinal
FROM catalog_calculation_items
