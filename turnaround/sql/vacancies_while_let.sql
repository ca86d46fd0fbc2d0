, let_rows AS (
    SELECT d.vacancy_id, d.vacancy_date, t.tenancy_id
    FROM vdays d JOIN ten t ON t.property_id = d.property_id AND t.tenancy_start_date <= d.vacancy_date
                           AND d.vacancy_date <= coalesce(t.tenancy_end_date, DATE '2026-06-30')
)
SELECT v.vacancy_id, v.property_id, v.vacancy_start_date, v.vacancy_end_exclusive, v.full_vacancy_days,
       CAST(count(DISTINCT r.vacancy_date) AS BIGINT) AS let_days,
       CAST(v.full_vacancy_days - count(DISTINCT r.vacancy_date) AS BIGINT) AS empty_days,
       CAST(count(DISTINCT r.tenancy_id) AS BIGINT) AS tenancy_count
FROM vac v JOIN let_rows r ON r.vacancy_id = v.vacancy_id
GROUP BY v.vacancy_id, v.property_id, v.vacancy_start_date, v.vacancy_end_exclusive, v.full_vacancy_days
