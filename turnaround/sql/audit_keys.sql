SELECT k.property_id, p.property_type_code, p.property_type, p.property_program_code, p.property_program,
       p.current_stage AS property_current_stage, p.current_stage_code AS property_current_stage_code,
       k.parent_engagement_id, k.key_id, k.key_reference,
       k.raw_date_received_from_tenant, k.date_received_from_tenant,
       k.raw_outgoing_inspection_date, k.outgoing_inspection_date,
       k.raw_contractor_notified_date, k.contractor_notified_date,
       k.raw_contractor_collect_key_date, k.contractor_collect_key_date,
       k.raw_contractor_return_key_date, k.contractor_return_key_date,
       k.raw_key_anchor_date, k.key_anchor_date,
       k.to_lockbox_onsite, k.contractor_name_comments, k.new_activated_property, k.vacancy_exemptions_code,
       k.vacancy_exemptions_desc, k.property_condition_code, k.property_condition,
       (SELECT k_off FROM o) AS source_date_offset_days, 'VIC' AS report_state
FROM keyrows k LEFT JOIN prop p ON p.property_id = k.property_id
