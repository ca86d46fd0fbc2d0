, ends AS (
    SELECT last_day(CAST(unnest(range(TIMESTAMP '2000-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS DATE)) AS d
),
states AS (
    SELECT e.d, p.entity,
           EXISTS (SELECT 1 FROM ten t WHERE t.property_id = p.property_id AND t.tenancy_start_date <= e.d
                   AND (t.tenancy_end_date IS NULL OR t.tenancy_end_date >= e.d)) AS is_let,
           EXISTS (SELECT 1 FROM vint x WHERE x.property_id = p.property_id AND x.void_start_date <= e.d
                   AND e.d < x.void_end_exclusive) AS is_blocked
    FROM ends e JOIN prop p ON (p.property_start_date IS NULL OR p.property_start_date <= e.d)
                           AND (p.property_end_date IS NULL OR p.property_end_date >= e.d)
)
SELECT d AS month_end, entity,
       CAST(count(*) AS BIGINT) AS in_service_count,
       CAST(count(*) FILTER (WHERE is_let) AS BIGINT) AS let_count,
       CAST(count(*) FILTER (WHERE is_blocked AND NOT is_let) AS BIGINT) AS blocked_count,
       CAST(count(*) FILTER (WHERE NOT is_blocked AND NOT is_let) AS BIGINT) AS ready_count,
       CAST(count(*) FILTER (WHERE is_let) AS DOUBLE) / count(*) AS occupancy_rate
FROM states
GROUP BY ALL
