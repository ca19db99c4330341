SELECT DISTINCT CustomerID, 'category' AS lookup, CustomerCategoryID AS missing_id
FROM sales_customers c
WHERE CustomerCategoryID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_customer_categories cc WHERE cc.CustomerCategoryID = c.CustomerCategoryID)
UNION
SELECT DISTINCT CustomerID, 'buying_group', BuyingGroupID
FROM sales_customers c
WHERE BuyingGroupID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_buying_groups bg WHERE bg.BuyingGroupID = c.BuyingGroupID)
