-- extends: vacancy_fact_ctes
, ents AS (SELECT DISTINCT entity FROM prop),
exc_by_entity AS (
    SELECT p.entity, count(*) AS n FROM exc e JOIN prop p ON p.property_id = e.property_id GROUP BY p.entity
),
flags AS (
    SELECT f.entity, max(f.has_exception_flag) AS vacancy_has_exception, max(f.property_has_exception_flag) AS property_has_any_exception
    FROM fact f WHERE f.vacancy_id IN (SELECT vacancy_id FROM vac_window) GROUP BY f.entity
)
SELECT e.entity, CAST(coalesce(x.n, 0) AS BIGINT) AS exception_count,
       CAST(g.vacancy_has_exception AS INTEGER) AS vacancy_has_exception,
       CAST(g.property_has_any_exception AS INTEGER) AS property_has_any_exception
FROM ents e
LEFT JOIN exc_by_entity x ON x.entity IS NOT DISTINCT FROM e.entity
LEFT JOIN flags g ON g.entity IS NOT DISTINCT FROM e.entity
