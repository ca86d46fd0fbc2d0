-- extends: vacancy_fact_ctes
SELECT vacancy_id, full_vacancy_days, full_tenantable_days, full_untenantable_days, full_other_days
FROM fact
WHERE full_tenantable_days + full_untenantable_days + full_other_days <> full_vacancy_days OR full_other_days <> 0
