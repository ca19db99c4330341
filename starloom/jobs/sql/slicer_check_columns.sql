SELECT t.ModelName, t.ID, t.Name AS Table_Name,
       CAST(EXISTS (SELECT 1 FROM catalog_columns c
                    WHERE c.ModelName = t.ModelName AND c.TableID = t.ID AND c.IsHidden = false) AS INTEGER)
         AS Slicer_CheckColumns
FROM catalog_tables t WHERE t.IsHidden = false
