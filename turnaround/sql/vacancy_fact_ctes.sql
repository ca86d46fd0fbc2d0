, kc AS (
    SELECT v.vacancy_id, k.key_id, k.key_reference,
           k.date_received_from_tenant, k.outgoing_inspection_date, k.contractor_notified_date, k.to_lockbox_onsite,
           k.contractor_collect_key_date, k.contractor_name_comments, k.contractor_return_key_date,
           k.new_activated_property, k.vacancy_exemptions_code, k.vacancy_exemptions_desc,
           k.property_condition_code, k.property_condition, k.key_anchor_date,
           CASE WHEN (k.date_received_from_tenant >= v.vacancy_start_date AND k.date_received_from_tenant < v.vacancy_end_exclusive)
                  OR (k.outgoing_inspection_date >= v.vacancy_start_date AND k.outgoing_inspection_date < v.vacancy_end_exclusive)
                  OR (k.contractor_notified_date >= v.vacancy_start_date AND k.contractor_notified_date < v.vacancy_end_exclusive)
                  OR (k.contractor_collect_key_date >= v.vacancy_start_date AND k.contractor_collect_key_date < v.vacancy_end_exclusive)
                  OR (k.contractor_return_key_date >= v.vacancy_start_date AND k.contractor_return_key_date < v.vacancy_end_exclusive)
                THEN 1 ELSE 0 END AS key_match_in_vacancy,
           CASE WHEN k.key_anchor_date IS NOT NULL THEN abs(k.key_anchor_date - v.vacancy_start_date) ELSE 999999 END AS key_distance_days
    FROM vac v LEFT JOIN keyrows k ON k.property_id = v.property_id
), kbest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY vacancy_id
            ORDER BY key_match_in_vacancy DESC, key_distance_days ASC, key_anchor_date DESC NULLS LAST, key_id DESC NULLS LAST) AS rk
        FROM kc
    ) WHERE rk = 1
), exc AS (
    SELECT t.property_id, 'EXC-' || t.property_id || '-' || t.tenancy_id || '-' || d.void_id || '-'
               || strftime(greatest(t.tenancy_start_date, d.void_start_date), '%Y%m%d') AS exception_id,
           'TENANCY_OVERLAPS_VOID' AS exception_type,
           greatest(t.tenancy_start_date, d.void_start_date) AS overlap_start_date,
           least(coalesce(t.tenancy_end_date + 1, cfg.s), d.void_end_exclusive) AS overlap_end_exclusive
    FROM ten t JOIN vint d ON d.property_id = t.property_id CROSS JOIN cfg
    WHERE t.tenancy_start_date IS NOT NULL
      AND greatest(t.tenancy_start_date, d.void_start_date) < least(coalesce(t.tenancy_end_date + 1, cfg.s), d.void_end_exclusive)
), vexc AS (
    SELECT v.vacancy_id,
           CAST(max(CASE WHEN e.exception_id IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS has_exception_flag,
           CAST(count(DISTINCT e.exception_id) AS BIGINT) AS exception_count,
           coalesce(string_agg(DISTINCT e.exception_type, ', ' ORDER BY e.exception_type), '') AS exception_types
    FROM vac v
    LEFT JOIN exc e ON e.property_id = v.property_id
      AND e.overlap_start_date < v.vacancy_end_exclusive AND e.overlap_end_exclusive > v.vacancy_start_date
    GROUP BY v.vacancy_id
), pexc AS (
    SELECT property_id, 1 AS property_has_exception_flag, CAST(count(DISTINCT exception_id) AS BIGINT) AS property_exception_count,
           string_agg(DISTINCT exception_type, ', ' ORDER BY exception_type) AS property_exception_types
    FROM exc GROUP BY property_id
), env AS (
    SELECT v.vacancy_id, min(d.void_start_date) AS overlap_void_start_date, max(d.void_end_date) AS overlap_void_end_date,
           max(d.void_end_exclusive) AS overlap_void_end_exclusive, CAST(count(DISTINCT d.void_id) AS BIGINT) AS overlap_void_record_count
    FROM vac v LEFT JOIN vint d ON d.property_id = v.property_id
      AND d.void_start_date < v.vacancy_end_exclusive AND d.void_end_exclusive > v.vacancy_start_date
    GROUP BY v.vacancy_id
), rep AS (
    SELECT * FROM (
        SELECT v.vacancy_id, d.void_id, d.void_reference, d.void_start_date, d.void_end_date, d.void_end_exclusive,
               d.void_reason_code, d.void_reason, d.property_condition_code AS void_property_condition_code,
               d.property_condition AS void_property_condition,
               row_number() OVER (PARTITION BY v.vacancy_id
                   ORDER BY d.void_start_date ASC NULLS LAST, d.void_end_exclusive DESC NULLS LAST, d.void_id ASC NULLS LAST) AS rk
        FROM vac v LEFT JOIN vint d ON d.property_id = v.property_id
          AND d.void_start_date < v.vacancy_end_exclusive AND d.void_end_exclusive > v.vacancy_start_date
    ) WHERE rk = 1
), life AS (
    SELECT vacancy_id,
           CAST(sum(vacancy_day_count) AS BIGINT) AS full_vacancy_days,
           CAST(sum(tenantable_day_count) AS BIGINT) AS full_tenantable_days,
           CAST(sum(untenantable_day_count) AS BIGINT) AS full_untenantable_days,
           CAST(sum(other_day_count) AS BIGINT) AS full_other_days,
           min(vacancy_date) AS first_vacancy_date, max(vacancy_date) AS last_vacancy_date,
           CAST(count(DISTINCT void_id) AS BIGINT) AS void_record_count
    FROM dayrows GROUP BY vacancy_id
)
, fact AS (
SELECT v.vacancy_id, v.property_id, v.property_number, v.property_short_address, v.entity, v.ownership, v.housing_program,
       v.property_type, v.property_program, v.property_source, v.current_stage,
       v.vacancy_origin, v.vacancy_reason_code, v.vacancy_reason, v.vacancy_start_date, v.vacancy_end_exclusive,
       v.vacancy_start_tenancy_id, v.vacancy_start_tenancy_start_date, v.vacancy_start_tenancy_end_date,
       v.vacancy_end_tenancy_id, v.vacancy_end_tenancy_start_date, v.vacancy_end_tenancy_end_date, v.report_state,
       l.full_vacancy_days,
       e.overlap_void_start_date, e.overlap_void_end_date, e.overlap_void_end_exclusive, e.overlap_void_record_count,
       r.void_id, r.void_reference, r.void_start_date, r.void_end_date, r.void_end_exclusive, r.void_reason_code, r.void_reason,
       r.void_property_condition_code, r.void_property_condition,
       k.key_id, k.key_reference, k.date_received_from_tenant AS key_date_received_from_tenant,
       k.outgoing_inspection_date AS key_outgoing_inspection_date, k.contractor_notified_date AS key_contractor_notified_date,
       k.to_lockbox_onsite AS key_to_lockbox_onsite, k.contractor_collect_key_date AS key_contractor_collect_key_date,
       k.contractor_name_comments AS key_contractor_name_comments, k.contractor_return_key_date AS key_contractor_return_key_date,
       k.new_activated_property AS key_new_activated_property, k.vacancy_exemptions_code AS key_vacancy_exemptions_code,
       k.vacancy_exemptions_desc AS key_vacancy_exemptions_desc, k.property_condition_code AS key_property_condition_code,
       k.property_condition AS key_property_condition,
       CAST(k.key_match_in_vacancy AS INTEGER) AS key_match_in_vacancy, CAST(k.key_distance_days AS INTEGER) AS key_distance_days,
       x.has_exception_flag, x.exception_count, x.exception_types,
       CAST(coalesce(p.property_has_exception_flag, 0) AS INTEGER) AS property_has_exception_flag,
       coalesce(p.property_exception_count, 0) AS property_exception_count, p.property_exception_types,
       l.full_tenantable_days, l.full_untenantable_days, l.full_other_days, l.first_vacancy_date, l.last_vacancy_date,
       l.void_record_count,
       l.full_vacancy_days <= 21 AS meets_21_day_benchmark, l.full_vacancy_days <= 48 AS meets_48_day_benchmark
FROM vac v
JOIN life l ON l.vacancy_id = v.vacancy_id
JOIN env e ON e.vacancy_id = v.vacancy_id
JOIN rep r ON r.vacancy_id = v.vacancy_id
JOIN kbest k ON k.vacancy_id = v.vacancy_id
JOIN vexc x ON x.vacancy_id = v.vacancy_id
LEFT JOIN pexc p ON p.property_id = v.property_id
)
