SELECT property_id, property_number, entity, ownership, housing_program, property_type, property_program,
       current_stage, raw_effective_property_start_date, property_start_date, raw_property_end_date, property_end_date,
       (SELECT p_off FROM o) AS source_date_offset_days
FROM prop WHERE property_id = '99999'
