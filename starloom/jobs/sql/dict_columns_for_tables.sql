SELECT c.ModelName, c.ID, c.TableID, c.ExplicitName AS Column_Name, c.Description AS Column_Description,
       c.ExplicitDataType AS Data_Type, c.DisplayFolder AS Display_Folder
FROM catalog_columns c
WHERE c.IsHidden = false
  AND EXISTS (SELECT 1 FROM catalog_tables t
              WHERE t.ModelName = c.ModelName AND t.ID = c.TableID AND t.IsHidden = false
                AND t.Name IN ('dim_date'))
