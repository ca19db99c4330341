-- include: star
SELECT * FROM dim_product
