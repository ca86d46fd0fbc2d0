SELECT key_id, key_reference, raw_key_anchor_date, key_anchor_date, date_received_from_tenant,
       outgoing_inspection_date, contractor_notified_date, contractor_collect_key_date, contractor_return_key_date,
       to_lockbox_onsite, contractor_name_comments
FROM keyrows WHERE property_id = '99999'
ORDER BY key_anchor_date DESC NULLS LAST, key_id
