SELECT v.entity, v.vacancy_origin, count(*) AS vacancy_count,
       CAST(sum(w.vacancy_days) AS BIGINT) AS vacancy_days,
       CAST(sum(w.tenantable_days) AS BIGINT) AS tenantable_days,
       CAST(sum(w.untenantable_days) AS BIGINT) AS untenantable_days,
       sum(w.vacancy_days) / count(*) AS average_vacancy_days,
       count(*) FILTER (WHERE w.vacancy_days <= 21) AS le_21_count,
       count(*) FILTER (WHERE w.vacancy_days <= 48) AS le_48_count,
       count(*) FILTER (WHERE w.vacancy_days <= 21) / count(*) AS pct_le_21,
       count(*) FILTER (WHERE w.vacancy_days <= 48) / count(*) AS pct_le_48
FROM vac_window w JOIN vac v ON v.vacancy_id = w.vacancy_id
GROUP BY v.entity, v.vacancy_origin
