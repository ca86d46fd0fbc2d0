, year_vac AS (
    SELECT year(vacancy_date) AS year, vacancy_id,
           sum(vacancy_day_count) AS vacancy_days, sum(tenantable_day_count) AS tenantable_days,
           sum(untenantable_day_count) AS untenantable_days
    FROM dayrows CROSS JOIN cfg WHERE vacancy_date <= w_last
    GROUP BY 1, 2
),
year_rows AS (
    SELECT y.*, v.entity, is_total
    FROM year_vac y JOIN vac v ON v.vacancy_id = y.vacancy_id CROSS JOIN (VALUES (false), (true)) t(is_total)
)
SELECT CAST(year AS INTEGER) AS year, is_total, CASE WHEN is_total THEN NULL ELSE entity END AS entity,
       CAST(count(*) AS BIGINT) AS vacancy_count,
       CAST(sum(vacancy_days) AS BIGINT) AS vacancy_days,
       CAST(sum(tenantable_days) AS BIGINT) AS tenantable_days,
       CAST(sum(untenantable_days) AS BIGINT) AS untenantable_days,
       CAST(sum(vacancy_days) AS DOUBLE) / count(*) AS average_vacancy_days,
       CAST(count(*) FILTER (WHERE vacancy_days <= 21) AS BIGINT) AS le_21_count,
       CAST(count(*) FILTER (WHERE vacancy_days <= 48) AS BIGINT) AS le_48_count,
       CAST(count(*) FILTER (WHERE vacancy_days <= 21) AS DOUBLE) / count(*) AS pct_le_21,
       CAST(count(*) FILTER (WHERE vacancy_days <= 48) AS DOUBLE) / count(*) AS pct_le_48
FROM year_rows
GROUP BY ALL
