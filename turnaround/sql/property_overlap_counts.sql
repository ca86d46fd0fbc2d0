, with_vac AS (SELECT DISTINCT property_id FROM vac_window_attr)
SELECT p.entity,
       CAST(count(*) FILTER (WHERE (p.property_start_date IS NULL OR p.property_start_date <= DATE '2026-06-30')
                                AND (p.property_end_date IS NULL OR p.property_end_date >= DATE '2025-07-01')) AS BIGINT) AS properties_in_period,
       CAST(count(*) FILTER (WHERE (p.property_start_date IS NULL OR p.property_start_date <= DATE '2026-06-30')
                                AND (p.property_end_date IS NULL OR p.property_end_date >= DATE '2025-07-01')
                                AND w.property_id IS NOT NULL) AS BIGINT) AS properties_with_vacancy,
       CAST(count(*) AS BIGINT) AS properties_total
FROM prop p LEFT JOIN with_vac w ON w.property_id = p.property_id
GROUP BY p.entity
