-- include: star
SELECT * FROM dim_date
WHERE Date <= (SELECT make_date(year(min(OrderDate)), 1, 1) + INTERVAL 9999 DAY FROM sales_orders)
