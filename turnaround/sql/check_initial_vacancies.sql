, firsts AS (SELECT property_id, tenancy_start_date AS first_tenancy_start_date FROM tord WHERE rn = 1)
SELECT p.property_id,
       CASE WHEN p.property_start_date IS NULL THEN 'NO_START_DATE'
            WHEN (CASE WHEN f.first_tenancy_start_date IS NOT NULL THEN f.first_tenancy_start_date + (o.b + 1) ELSE cfg.s END)
                 <= p.property_start_date + o.d THEN 'LET_FROM_START'
            WHEN p.property_end_date IS NOT NULL AND p.property_end_date + o.c <= p.property_start_date + o.d THEN 'ENDED_BEFORE_START'
            ELSE 'MISSING' END AS reason,
       p.property_start_date, f.first_tenancy_start_date
FROM prop p
LEFT JOIN firsts f ON f.property_id = p.property_id
CROSS JOIN o CROSS JOIN cfg
WHERE p.property_id NOT IN (SELECT property_id FROM vac WHERE vacancy_origin = 'property_start')
