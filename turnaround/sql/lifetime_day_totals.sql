SELECT vacancy_id,
       CAST(sum(vacancy_day_count) AS BIGINT) AS full_vacancy_days,
       CAST(sum(tenantable_day_count) AS BIGINT) AS full_tenantable_days,
       CAST(sum(untenantable_day_count) AS BIGINT) AS full_untenantable_days,
       CAST(sum(other_day_count) AS BIGINT) AS full_other_days,
       min(vacancy_date) AS first_vacancy_date,
       max(vacancy_date) AS last_vacancy_date,
       CAST(count(DISTINCT void_id) AS BIGINT) AS void_record_count
FROM dayrows
GROUP BY vacancy_id
