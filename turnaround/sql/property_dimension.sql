SELECT property_id, property_number, property_short_address, suburb, state, postcode,
       entity_code, entity, ownership_code, ownership, housing_program_code, housing_program,
       property_type_code, property_type, property_program_code, property_program,
       property_program_code AS property_source_code, property_program AS property_source,
       property_start_date, property_end_date, inactive_date, current_stage, current_stage_code, active_code,
       'VIC' AS report_state
FROM prop
