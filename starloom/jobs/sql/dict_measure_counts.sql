SELECT ModelName, TableID, CAST(count(ID) AS BIGINT) AS measure_count
FROM catalog_measures WHERE IsHidden = false
GROUP BY ModelName, TableID
