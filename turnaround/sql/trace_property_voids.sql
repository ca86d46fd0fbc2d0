SELECT void_id, void_reference, raw_void_start_date, void_start_date, raw_void_end_date, void_end_date,
       void_reason, property_condition
FROM vd WHERE property_id = '99999'
ORDER BY void_start_date ASC NULLS LAST, void_id
