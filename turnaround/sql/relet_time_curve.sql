, lasted AS (
    SELECT coalesce('=' || entity, '') AS e, entity, full_vacancy_days AS days,
           coalesce(vacancy_end_exclusive = vacancy_end_tenancy_start_date, false) AS relet
    FROM vac
),
steps AS (
    SELECT r.e, r.entity, r.days, (SELECT count(*) FROM lasted x WHERE x.e = r.e AND x.days >= r.days) AS at_risk_count,
           count(*) AS relet_count
    FROM lasted r
    WHERE r.relet
    GROUP BY r.e, r.entity, r.days
)
SELECT s.entity, s.days, s.at_risk_count, s.relet_count,
       (SELECT product(1 - b.relet_count / b.at_risk_count) FROM steps b WHERE b.e = s.e AND b.days <= s.days) AS share_unlet
FROM steps s
