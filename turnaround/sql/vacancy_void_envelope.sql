SELECT v.vacancy_id,
       min(d.void_start_date) AS overlap_void_start_date,
       max(d.void_end_date) AS overlap_void_end_date,
       max(d.void_end_exclusive) AS overlap_void_end_exclusive,
       CAST(count(DISTINCT d.void_id) AS BIGINT) AS overlap_void_record_count
FROM vac v
LEFT JOIN vint d ON d.property_id = v.property_id
  AND d.void_start_date < v.vacancy_end_exclusive AND d.void_end_exclusive > v.vacancy_start_date
GROUP BY v.vacancy_id
