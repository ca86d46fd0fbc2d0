, kc AS (
    SELECT v.vacancy_id, k.key_id, k.key_reference,
           k.date_received_from_tenant, k.outgoing_inspection_date, k.contractor_notified_date,
           k.contractor_collect_key_date, k.contractor_return_key_date, k.key_anchor_date,
           CASE WHEN (k.date_received_from_tenant >= v.vacancy_start_date AND k.date_received_from_tenant < v.vacancy_end_exclusive)
                  OR (k.outgoing_inspection_date >= v.vacancy_start_date AND k.outgoing_inspection_date < v.vacancy_end_exclusive)
                  OR (k.contractor_notified_date >= v.vacancy_start_date AND k.contractor_notified_date < v.vacancy_end_exclusive)
                  OR (k.contractor_collect_key_date >= v.vacancy_start_date AND k.contractor_collect_key_date < v.vacancy_end_exclusive)
                  OR (k.contractor_return_key_date >= v.vacancy_start_date AND k.contractor_return_key_date < v.vacancy_end_exclusive)
                THEN 1 ELSE 0 END AS key_match_in_vacancy,
           CASE WHEN k.key_anchor_date IS NOT NULL THEN abs(k.key_anchor_date - v.vacancy_start_date) ELSE 999999 END AS key_distance_days
    FROM vac v LEFT JOIN keyrows k ON k.property_id = v.property_id
)
SELECT vacancy_id, key_id, key_reference,
       date_received_from_tenant AS key_date_received_from_tenant,
       outgoing_inspection_date AS key_outgoing_inspection_date,
       contractor_notified_date AS key_contractor_notified_date,
       contractor_collect_key_date AS key_contractor_collect_key_date,
       contractor_return_key_date AS key_contractor_return_key_date,
       CAST(key_match_in_vacancy AS INTEGER) AS key_match_in_vacancy,
       CAST(key_distance_days AS INTEGER) AS key_distance_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY vacancy_id
        ORDER BY key_match_in_vacancy DESC, key_distance_days ASC, key_anchor_date DESC NULLS LAST, key_id DESC NULLS LAST) AS rk
    FROM kc
)
WHERE rk = 1 AND vacancy_id IN (
    SELECT vacancy_id FROM (
        SELECT vacancy_id, count(*) AS n FROM window_rows GROUP BY vacancy_id
    ) ORDER BY n DESC, vacancy_id LIMIT 1
)
