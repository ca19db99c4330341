SELECT ModelName, ID, TableID, ExplicitName AS Column_Name, Description AS Column_Description,
       ExplicitDataType AS Data_Type, DisplayFolder AS Display_Folder
FROM catalog_columns WHERE IsHidden = false
