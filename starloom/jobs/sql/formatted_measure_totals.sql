-- include: star
, totals AS (SELECT sum(Quantity) AS q, sum(SalesAmount) AS s FROM fct_orders)
SELECT CASE WHEN q IS NULL THEN NULL
            WHEN q < 0 THEN '-' || format('{:,}', CAST(-round(q, 0) AS HUGEINT))
            ELSE format('{:,}', CAST(round(q, 0) AS HUGEINT)) END AS quantity_display,
       CASE WHEN s IS NULL THEN NULL
            WHEN s < 0 THEN '$ -' || format('{:,}', CAST(-round(s, 0) AS HUGEINT))
            ELSE '$ ' || format('{:,}', CAST(round(s, 0) AS HUGEINT)) END AS sales_amount_display
FROM totals
