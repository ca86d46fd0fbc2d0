, span AS (SELECT min(vacancy_start_date) AS first_day, max(vacancy_end_exclusive) AS end_day FROM vac)
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(date_trunc('month', d) AS DATE) AS month_start
FROM (SELECT unnest(range(CAST(first_day AS TIMESTAMP), CAST(end_day AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM span)
