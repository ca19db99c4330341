-- include: star
SELECT DateKey, strftime(Date, '%Y-%m-%d') AS date_display FROM dim_date
