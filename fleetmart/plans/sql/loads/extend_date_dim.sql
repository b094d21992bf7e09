WITH $rentals,
years AS (SELECT DISTINCT year(unnest([start_day, end_day])) AS y FROM rentals),
days AS (SELECT y, make_date(y, 1, 1) + unnest(range(366))::INTEGER AS date FROM years)
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_key, date, year(date)::INTEGER AS year,
       month(date)::INTEGER AS month, day(date)::INTEGER AS day, quarter(date)::INTEGER AS quarter
FROM days
WHERE year(date) = y AND date NOT IN (SELECT date FROM date_dim)
