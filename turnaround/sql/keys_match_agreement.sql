-- extends: vacancy_fact_ctes
, named AS (
    SELECT DISTINCT v.vacancy_id, v.property_id, d.key_register_engagement_id AS key_id
    FROM vac v JOIN vint d ON d.property_id = v.property_id
      AND d.void_start_date < v.vacancy_end_exclusive AND d.void_end_exclusive > v.vacancy_start_date
    WHERE d.key_register_engagement_id IS NOT NULL
)
SELECT n.vacancy_id, n.property_id, m.key_id AS matched_key_id, count(*) AS named_key_count,
       CASE WHEN count(*) FILTER (WHERE n.key_id = m.key_id) > 0 THEN 'same'
            WHEN count(*) FILTER (WHERE EXISTS (
                SELECT 1 FROM keyrows k WHERE k.property_id = n.property_id AND k.key_id = n.key_id)) > 0 THEN 'other'
            ELSE 'unusable' END AS agreement
FROM named n JOIN kbest m ON m.vacancy_id = n.vacancy_id
GROUP BY n.vacancy_id, n.property_id, m.key_id
