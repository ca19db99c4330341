-- include: star
SELECT * FROM dim_date
