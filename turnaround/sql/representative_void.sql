SELECT vacancy_id, void_id, void_reference, void_start_date, void_end_date, void_end_exclusive,
       void_reason_code, void_reason, void_property_condition_code, void_property_condition
FROM (
    SELECT v.vacancy_id, d.void_id, d.void_reference, d.void_start_date, d.void_end_date, d.void_end_exclusive,
           d.void_reason_code, d.void_reason, d.property_condition_code AS void_property_condition_code,
           d.property_condition AS void_property_condition,
           row_number() OVER (PARTITION BY v.vacancy_id
                              ORDER BY d.void_start_date ASC NULLS LAST, d.void_end_exclusive DESC NULLS LAST, d.void_id ASC NULLS LAST) AS rk
    FROM vac v
    LEFT JOIN vint d ON d.property_id = v.property_id
      AND d.void_start_date < v.vacancy_end_exclusive AND d.void_end_exclusive > v.vacancy_start_date
)
WHERE rk = 1
