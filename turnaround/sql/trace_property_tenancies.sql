SELECT tenancy_id, tenancy_reference, raw_tenancy_start_date, tenancy_start_date, raw_tenancy_end_date,
       tenancy_end_date, tenancy_end_reason, current_stage
FROM ten WHERE property_id = '99999'
ORDER BY tenancy_start_date ASC NULLS LAST, tenancy_id
