SELECT v.property_id, p.property_type_code, p.property_type, p.property_program_code, p.property_program,
       p.current_stage AS property_current_stage, p.current_stage_code AS property_current_stage_code,
       v.void_id, v.void_reference, v.raw_void_start_date, v.void_start_date, v.raw_void_end_date, v.void_end_date,
       v.void_reason_code, v.void_reason, v.property_condition_code, v.property_condition, v.key_register_engagement_id,
       (SELECT v_off FROM o) AS source_date_offset_days, 'VIC' AS report_state
FROM vd v LEFT JOIN prop p ON p.property_id = v.property_id
