, quarter_vac AS (
    SELECT CAST(date_trunc('quarter', vacancy_date) AS DATE) AS quarter, vacancy_id,
           sum(vacancy_day_count) AS vacancy_days, sum(tenantable_day_count) AS tenantable_days,
           sum(untenantable_day_count) AS untenantable_days
    FROM dayrows CROSS JOIN cfg WHERE vacancy_date <= w_last
    GROUP BY 1, 2
),
quarters AS (
    SELECT CAST(unnest(range(CAST(min(quarter) AS TIMESTAMP), TIMESTAMP '2026-07-01', INTERVAL 3 MONTH)) AS DATE) AS q FROM quarter_vac
),
window_vac AS (
    SELECT a.q AS window_start, CAST(b.q + INTERVAL 3 MONTH AS DATE) - 1 AS window_end, v.vacancy_id,
           sum(v.vacancy_days) AS vacancy_days, sum(v.tenantable_days) AS tenantable_days, sum(v.untenantable_days) AS untenantable_days
    FROM quarters a JOIN quarters b ON a.q <= b.q JOIN quarter_vac v ON v.quarter BETWEEN a.q AND b.q
    GROUP BY ALL
)
SELECT w.window_start, w.window_end, v.entity,
       CAST(count(*) AS BIGINT) AS vacancy_count,
       CAST(sum(w.vacancy_days) AS BIGINT) AS vacancy_days,
       CAST(sum(w.tenantable_days) AS BIGINT) AS tenantable_days,
       CAST(sum(w.untenantable_days) AS BIGINT) AS untenantable_days,
       CAST(sum(w.vacancy_days) AS DOUBLE) / count(*) AS average_vacancy_days,
       CAST(count(*) FILTER (WHERE w.vacancy_days <= 21) AS BIGINT) AS le_21_count,
       CAST(count(*) FILTER (WHERE w.vacancy_days <= 48) AS BIGINT) AS le_48_count,
       CAST(count(*) FILTER (WHERE w.vacancy_days <= 21) AS DOUBLE) / count(*) AS pct_le_21,
       CAST(count(*) FILTER (WHERE w.vacancy_days <= 48) AS DOUBLE) / count(*) AS pct_le_48
FROM window_vac w JOIN vac v ON v.vacancy_id = w.vacancy_id
GROUP BY ALL
