SELECT ModelName, ID, TableID, Name AS Measure_Name, Description AS Measure_Description, Expression,
       FormatString AS Format_String, DisplayFolder AS Display_Folder
FROM catalog_measures WHERE IsHidden = false
