-- include: star
SELECT * FROM fct_orders
