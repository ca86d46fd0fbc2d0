, exc_pairs AS (
    SELECT t.property_id, t.tenancy_id, t.tenancy_reference, t.raw_tenancy_start_date, t.tenancy_start_date,
           t.raw_tenancy_end_date, t.tenancy_end_date,
           d.void_id, d.void_reference, d.raw_void_start_date, d.void_start_date, d.raw_void_end_date, d.void_end_date,
           greatest(t.tenancy_start_date, d.void_start_date) AS overlap_start_date,
           least(coalesce(t.tenancy_end_date + 1, cfg.s), d.void_end_exclusive) AS overlap_end_exclusive
    FROM ten t JOIN vint d ON d.property_id = t.property_id CROSS JOIN cfg
    WHERE t.tenancy_start_date IS NOT NULL
)
, exc AS (
SELECT 'EXC-' || e.property_id || '-' || e.tenancy_id || '-' || e.void_id || '-' || strftime(e.overlap_start_date, '%Y%m%d') AS exception_id,
       'TENANCY_OVERLAPS_VOID' AS exception_type, 'Error' AS exception_severity,
       e.property_id, p.property_number, p.property_short_address, p.entity, p.ownership, p.housing_program,
       p.property_type, p.property_program, p.current_stage,
       e.tenancy_id, e.tenancy_reference, e.raw_tenancy_start_date, e.tenancy_start_date, e.raw_tenancy_end_date, e.tenancy_end_date,
       e.void_id, e.void_reference, e.raw_void_start_date, e.void_start_date, e.raw_void_end_date, e.void_end_date,
       e.overlap_start_date, e.overlap_end_exclusive - 1 AS overlap_end_date,
       CAST(e.overlap_end_exclusive - e.overlap_start_date AS INTEGER) AS overlap_days,
       'Tenancy ' || e.tenancy_id || ' overlaps void ' || e.void_id || ' for '
           || CAST(e.overlap_end_exclusive - e.overlap_start_date AS VARCHAR) || ' day(s).' AS exception_summary,
       'VIC' AS report_state
FROM exc_pairs e LEFT JOIN prop p ON p.property_id = e.property_id
WHERE e.overlap_start_date < e.overlap_end_exclusive
)
SELECT exception_id, property_id, entity, ownership, tenancy_id, void_id, overlap_start_date, overlap_end_date,
       overlap_days, exception_summary
FROM exc
WHERE ownership IN ('Owned', 'Leased') AND exception_type = 'TENANCY_OVERLAPS_VOID' AND exception_severity = 'Error'
ORDER BY overlap_days DESC, exception_id
