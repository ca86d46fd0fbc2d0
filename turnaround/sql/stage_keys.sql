SELECT key_id, parent_engagement_id, property_id, key_reference,
       date_received_from_tenant, outgoing_inspection_date, contractor_notified_date,
       contractor_collect_key_date, contractor_return_key_date,
       raw_date_received_from_tenant, raw_outgoing_inspection_date, raw_contractor_notified_date,
       raw_contractor_collect_key_date, raw_contractor_return_key_date,
       key_anchor_date, raw_key_anchor_date,
       to_lockbox_onsite, contractor_name_comments, new_activated_property, vacancy_exemptions_code,
       vacancy_exemptions_desc, property_condition_code, property_condition
FROM keyrows
