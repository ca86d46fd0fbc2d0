SELECT v.vacancy_id,
       CASE WHEN v.vacancy_end_exclusive = cfg.s THEN 'AS_AT'
            WHEN p.property_end_date IS NOT NULL AND v.vacancy_end_exclusive = p.property_end_date + o.c
                 AND p.property_end_date + o.c < cfg.s THEN 'PROPERTY_END'
            ELSE 'WRONG' END AS end_kind,
       v.vacancy_end_exclusive, p.property_end_date
FROM vac v JOIN prop p ON p.property_id = v.property_id CROSS JOIN o CROSS JOIN cfg
WHERE v.vacancy_end_tenancy_id IS NULL OR v.vacancy_end_tenancy_start_date IS NULL
