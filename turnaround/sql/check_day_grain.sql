SELECT vacancy_id, vacancy_date, CAST(count(*) AS BIGINT) AS row_count
FROM dayrows
GROUP BY vacancy_id, vacancy_date
HAVING count(*) > 1
