WITH $rentals,
named AS (SELECT unnest([start_day, end_day]) AS date FROM rentals),
days AS (SELECT min(date) + unnest(range(max(date) - min(date) + 1))::INTEGER AS date FROM named)
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_key, date, year(date)::INTEGER AS year,
       month(date)::INTEGER AS month, day(date)::INTEGER AS day, quarter(date)::INTEGER AS quarter
FROM days
