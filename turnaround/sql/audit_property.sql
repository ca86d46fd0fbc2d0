SELECT property_id, property_number, property_short_address, suburb, state, postcode,
       entity_code, entity, ownership_code, ownership, housing_program_code, housing_program,
       property_type_code, property_type, property_program_code, property_program,
       raw_property_start_date, raw_record_start_date, raw_effective_property_start_date, property_start_date,
       raw_property_end_date, property_end_date, raw_inactive_date, inactive_date,
       current_stage, current_stage_code, active_code,
       (SELECT p_off FROM o) AS source_date_offset_days, 'VIC' AS report_state
FROM prop
