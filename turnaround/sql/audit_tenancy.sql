SELECT t.property_id, p.property_type_code, p.property_type, p.property_program_code, p.property_program,
       p.current_stage AS property_current_stage, p.current_stage_code AS property_current_stage_code,
       t.tenancy_id, t.tenancy_reference, t.raw_tenancy_start_date, t.tenancy_start_date,
       t.raw_tenancy_end_date, t.tenancy_end_date, t.tenancy_end_reason_code, t.tenancy_end_reason,
       t.active_code, t.raw_inactive_date, t.inactive_date,
       (SELECT t_off FROM o) AS source_date_offset_days, 'VIC' AS report_state
FROM ten t LEFT JOIN prop p ON p.property_id = t.property_id
