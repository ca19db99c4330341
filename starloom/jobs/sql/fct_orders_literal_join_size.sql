-- include: star
, literal AS (
  SELECT count(*) FILTER (WHERE ol.StockItemID IS NOT NULL) AS with_item,
         count(*) FILTER (WHERE ol.StockItemID IS NULL) AS without_item
  FROM sales_order_lines ol
  LEFT JOIN sales_orders o ON ol.OrderID = o.OrderID
  LEFT JOIN dim_customer dc ON o.CustomerID = dc.CustomerID
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM fct_orders) AS fact_rows,
       CAST((SELECT count(*) FROM dim_product) * with_item + without_item AS DECIMAL(38, 0)) AS literal_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_product) AS product_rows
FROM literal
