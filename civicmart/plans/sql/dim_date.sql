SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, CAST(d AS DATE) AS full_date,
    year(d) AS year, quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name,
    dayname(d) AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM range(DATE '2010-01-01', DATE '2030-01-01', INTERVAL 1 DAY) AS days(d)
