-- standalone
SELECT CAST(key_id AS VARCHAR) AS key_id, CAST(parent_engagement_id AS VARCHAR) AS property_id, column_name, raw_text
FROM (
    SELECT key_id, parent_engagement_id, 'date_received_from_tenant' AS column_name, date_received_from_tenant AS raw_text FROM key_register
    UNION ALL SELECT key_id, parent_engagement_id, 'outgoing_inspection_date', outgoing_inspection_date FROM key_register
    UNION ALL SELECT key_id, parent_engagement_id, 'contractor_notified_date', contractor_notified_date FROM key_register
    UNION ALL SELECT key_id, parent_engagement_id, 'contractor_collect_key_date', contractor_collect_k_date FROM key_register
    UNION ALL SELECT key_id, parent_engagement_id, 'contractor_return_key_date', contractor_return_k_date FROM key_register
)
WHERE raw_text IS NOT NULL
  AND NOT coalesce(
        regexp_full_match(trim(raw_text), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?')
        AND try_strptime(substr(trim(raw_text), 1, 10), '%Y-%m-%d') IS NOT NULL, false)
