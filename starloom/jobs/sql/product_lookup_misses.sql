SELECT DISTINCT StockItemID, 'colour' AS lookup, ColorID AS missing_id
FROM warehouse_stock_items si
WHERE ColorID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse_colors c WHERE c.ColorID = si.ColorID)
UNION
SELECT DISTINCT StockItemID, 'supplier', SupplierID
FROM warehouse_stock_items si
WHERE SupplierID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchasing_suppliers s WHERE s.SupplierID = si.SupplierID)
UNION
SELECT DISTINCT si.StockItemID, 'supplier_category', s.SupplierCategoryID
FROM warehouse_stock_items si JOIN purchasing_suppliers s ON s.SupplierID = si.SupplierID
WHERE s.SupplierCategoryID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchasing_supplier_categories sc WHERE sc.SupplierCategoryID = s.SupplierCategoryID)
