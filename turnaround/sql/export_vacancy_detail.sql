-- extends: vacancy_fact_ctes
SELECT f.vacancy_id, f.property_id, f.property_number, f.property_short_address, f.entity, f.ownership, f.housing_program,
       f.property_type, f.property_program, f.current_stage, f.property_source, f.vacancy_origin, f.vacancy_reason,
       f.property_has_exception_flag, f.has_exception_flag, p.property_start_date, p.property_end_date,
       f.vacancy_start_tenancy_id, f.vacancy_start_tenancy_end_date, f.vacancy_start_date, f.vacancy_end_exclusive,
       f.vacancy_end_tenancy_id, f.vacancy_end_tenancy_start_date, f.void_id, f.void_reference, f.void_start_date,
       f.void_end_date, f.void_reason, f.overlap_void_start_date, f.overlap_void_end_date, f.exception_count,
       f.exception_types,
       coalesce(w.vacancy_days, 0) AS vacancy_days, coalesce(w.tenantable_days, 0) AS tenantable_days,
       coalesce(w.untenantable_days, 0) AS untenantable_days, coalesce(w.other_days, 0) AS other_days,
       f.key_id, f.key_reference, f.key_vacancy_exemptions_code, f.key_vacancy_exemptions_desc,
       f.key_property_condition_code, f.key_property_condition, f.key_contractor_notified_date, f.key_to_lockbox_onsite,
       f.key_contractor_collect_key_date, f.key_contractor_name_comments, f.key_contractor_return_key_date
FROM fact f
JOIN prop p ON p.property_id = f.property_id
LEFT JOIN vac_window w ON w.vacancy_id = f.vacancy_id
WHERE f.vacancy_start_date <= DATE '2026-06-30' AND f.vacancy_end_exclusive - 1 >= DATE '2025-07-01'
ORDER BY f.vacancy_start_date DESC, f.vacancy_id
