, one_key AS (SELECT DISTINCT ON (property_id, key_id) * FROM keyrows),
lengths AS (
    SELECT property_id, 'received_to_inspection' AS stage, outgoing_inspection_date - date_received_from_tenant AS days FROM one_key
    UNION ALL SELECT property_id, 'inspection_to_notified', contractor_notified_date - outgoing_inspection_date FROM one_key
    UNION ALL SELECT property_id, 'notified_to_collected', contractor_collect_key_date - contractor_notified_date FROM one_key
    UNION ALL SELECT property_id, 'collected_to_returned', contractor_return_key_date - contractor_collect_key_date FROM one_key
)
SELECT p.entity, l.stage, CAST(count(*) AS BIGINT) AS record_count, CAST(avg(l.days) AS DOUBLE) AS average_days,
       CAST(median(l.days) AS DOUBLE) AS median_days, CAST(count(*) FILTER (WHERE l.days < 0) AS BIGINT) AS out_of_order_count
FROM lengths l JOIN prop p ON p.property_id = l.property_id
WHERE l.days IS NOT NULL
GROUP BY ALL
