-- Staged registers and derived vacancies, written the plain way for DuckDB:
-- whole-property window functions and one row per vacancy day.  Run
-- parameters: state VIC, as-at date 2026-06-30 (snapshot boundary
-- 2026-07-01), report window 2025-07-01 to 2026-06-30.
WITH
cfg AS (
    SELECT DATE '2026-07-01' AS s, DATE '2025-07-01' AS w_first, DATE '2026-06-30' AS w_last, 'VIC' AS state
),
active_rules AS (
    SELECT rule_name, offset_days, is_active, effective_from, comment, updated_by, updated_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY rule_name
            ORDER BY effective_from DESC NULLS LAST, updated_at DESC NULLS LAST, offset_days DESC
        ) AS rn
        FROM rule_history
        WHERE coalesce(is_active, true)
    )
    WHERE rn = 1
),
rule_defaults(rule_name, default_offset) AS (
    VALUES ('tenancy_end_to_vacancy_start', 1),
           ('next_tenancy_start_to_vacancy_end', -1),
           ('property_end_to_vacancy_end', 1),
           ('property_start_to_vacancy_start', 0),
           ('property_source_date_offset', 0),
           ('tenancy_source_date_offset', 0),
           ('void_source_date_offset', 0),
           ('keys_source_date_offset', 0)
),
resolved AS (
    SELECT d.rule_name,
           CAST(coalesce(a.offset_days, d.default_offset) AS BIGINT) AS offset_days,
           a.rule_name IS NULL AS from_default
    FROM rule_defaults d LEFT JOIN active_rules a ON a.rule_name = d.rule_name
),
o AS (
    SELECT
        CAST(max(offset_days) FILTER (WHERE rule_name = 'tenancy_end_to_vacancy_start') AS INTEGER) AS a,
        CAST(max(offset_days) FILTER (WHERE rule_name = 'next_tenancy_start_to_vacancy_end') AS INTEGER) AS b,
        CAST(max(offset_days) FILTER (WHERE rule_name = 'property_end_to_vacancy_end') AS INTEGER) AS c,
        CAST(max(offset_days) FILTER (WHERE rule_name = 'property_start_to_vacancy_start') AS INTEGER) AS d,
        CAST(max(offset_days) FILTER (WHERE rule_name = 'property_source_date_offset') AS INTEGER) AS p_off,
        CAST(max(offset_days) FILTER (WHERE rule_name = 'tenancy_source_date_offset') AS INTEGER) AS t_off,
        CAST(max(offset_days) FILTER (WHERE rule_name = 'void_source_date_offset') AS INTEGER) AS v_off,
        CAST(max(offset_days) FILTER (WHERE rule_name = 'keys_source_date_offset') AS INTEGER) AS k_off
    FROM resolved
),
prop_rec AS (
    SELECT
        CAST(propertyid AS VARCHAR) AS property_id,
        propertynumber AS property_number,
        propertyshortaddress AS property_short_address,
        suburb,
        state,
        postcode,
        entity AS entity_code,
        entityd AS entity,
        ownership AS ownership_code,
        ownershipd AS ownership,
        housingprogram AS housing_program_code,
        housingprogramd AS housing_program,
        propertytype AS property_type_code,
        propertytyped AS property_type,
        propertyprogram AS property_program_code,
        propertyprogramd AS property_program,
        coalesce(CAST(propertystartdate AS DATE) + o.p_off, CAST(startdate AS DATE) + o.p_off) AS property_start_date,
        CAST(startdate AS DATE) + o.p_off AS record_start_date,
        CAST(terminationdate AS DATE) + o.p_off AS property_end_date,
        CAST(inactivedate AS DATE) + o.p_off AS inactive_date,
        currentstage AS current_stage,
        currentstagecode AS current_stage_code,
        activecode AS active_code,
        CAST(propertystartdate AS DATE) AS raw_property_start_date,
        CAST(startdate AS DATE) AS raw_record_start_date,
        CAST(terminationdate AS DATE) AS raw_property_end_date,
        CAST(inactivedate AS DATE) AS raw_inactive_date,
        coalesce(CAST(propertystartdate AS DATE), CAST(startdate AS DATE)) AS raw_effective_property_start_date
    FROM property_register CROSS JOIN o
    WHERE upper(state) = 'VIC'
),
prop AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY property_id
            ORDER BY record_start_date DESC NULLS LAST,
                     property_number ASC NULLS LAST, property_short_address ASC NULLS LAST,
                     suburb ASC NULLS LAST, state ASC NULLS LAST, postcode ASC NULLS LAST,
                     entity_code ASC NULLS LAST, entity ASC NULLS LAST,
                     ownership_code ASC NULLS LAST, ownership ASC NULLS LAST,
                     housing_program_code ASC NULLS LAST, housing_program ASC NULLS LAST,
                     property_type_code ASC NULLS LAST, property_type ASC NULLS LAST,
                     property_program_code ASC NULLS LAST, property_program ASC NULLS LAST,
                     CAST(property_start_date AS VARCHAR) ASC NULLS LAST,
                     CAST(record_start_date AS VARCHAR) ASC NULLS LAST,
                     CAST(property_end_date AS VARCHAR) ASC NULLS LAST,
                     CAST(inactive_date AS VARCHAR) ASC NULLS LAST,
                     current_stage ASC NULLS LAST, current_stage_code ASC NULLS LAST, active_code ASC NULLS LAST,
                     CAST(raw_property_start_date AS VARCHAR) ASC NULLS LAST,
                     CAST(raw_record_start_date AS VARCHAR) ASC NULLS LAST,
                     CAST(raw_property_end_date AS VARCHAR) ASC NULLS LAST,
                     CAST(raw_inactive_date AS VARCHAR) ASC NULLS LAST,
                     CAST(raw_effective_property_start_date AS VARCHAR) ASC NULLS LAST
        ) AS rn
        FROM prop_rec
    )
    WHERE rn = 1
),
ten AS (
    SELECT
        CAST(tenancyid AS VARCHAR) AS tenancy_id,
        tenancyreference AS tenancy_reference,
        CAST(propid AS VARCHAR) AS property_id,
        CAST(tenancystartdate AS DATE) + o.t_off AS tenancy_start_date,
        CAST(tenancyenddate AS DATE) + o.t_off AS tenancy_end_date,
        endoftenancyreason AS tenancy_end_reason_code,
        endoftenancyreasondes AS tenancy_end_reason,
        currentstage AS current_stage,
        currentstagecode AS current_stage_code,
        activecode AS active_code,
        CAST(inactivedate AS DATE) + o.t_off AS inactive_date,
        CAST(tenancystartdate AS DATE) AS raw_tenancy_start_date,
        CAST(tenancyenddate AS DATE) AS raw_tenancy_end_date,
        CAST(inactivedate AS DATE) AS raw_inactive_date
    FROM tenancy_register CROSS JOIN o
    WHERE propid IS NOT NULL
),
vd AS (
    SELECT
        CAST(void_id AS VARCHAR) AS void_id,
        CAST(prop_id AS VARCHAR) AS property_id,
        void_reference,
        CAST(void_from_date AS DATE) + o.v_off AS void_start_date,
        CAST(void_to_date AS DATE) + o.v_off AS void_end_date,
        void_reason AS void_reason_code,
        void_reason_d AS void_reason,
        property_condition AS property_condition_code,
        property_condition_d AS property_condition,
        CAST(key_register_eng_id AS VARCHAR) AS key_register_engagement_id,
        CAST(void_from_date AS DATE) AS raw_void_start_date,
        CAST(void_to_date AS DATE) AS raw_void_end_date
    FROM void_register CROSS JOIN o
    WHERE prop_id IS NOT NULL
),
key_raw AS (
    SELECT
        CAST(key_id AS VARCHAR) AS key_id,
        CAST(parent_engagement_id AS VARCHAR) AS parent_engagement_id,
        CAST(parent_engagement_id AS VARCHAR) AS property_id,
        key_reference,
        CASE WHEN regexp_full_match(trim(date_received_from_tenant), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?')
             THEN CAST(try_strptime(substr(trim(date_received_from_tenant), 1, 10), '%Y-%m-%d') AS DATE) END AS raw_date_received_from_tenant,
        CASE WHEN regexp_full_match(trim(outgoing_inspection_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?')
             THEN CAST(try_strptime(substr(trim(outgoing_inspection_date), 1, 10), '%Y-%m-%d') AS DATE) END AS raw_outgoing_inspection_date,
        CASE WHEN regexp_full_match(trim(contractor_notified_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?')
             THEN CAST(try_strptime(substr(trim(contractor_notified_date), 1, 10), '%Y-%m-%d') AS DATE) END AS raw_contractor_notified_date,
        CASE WHEN regexp_full_match(trim(contractor_collect_k_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?')
             THEN CAST(try_strptime(substr(trim(contractor_collect_k_date), 1, 10), '%Y-%m-%d') AS DATE) END AS raw_contractor_collect_key_date,
        CASE WHEN regexp_full_match(trim(contractor_return_k_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?')
             THEN CAST(try_strptime(substr(trim(contractor_return_k_date), 1, 10), '%Y-%m-%d') AS DATE) END AS raw_contractor_return_key_date,
        to_lockbox_onsite,
        contractor_name_comments,
        new_activated_property,
        vacancy_exemptions_c AS vacancy_exemptions_code,
        vacancy_exemptions_desc,
        property_condition AS property_condition_code,
        property_condition_d AS property_condition
    FROM key_register
    WHERE parent_engagement_id IS NOT NULL
),
keyrows AS (
    SELECT
        key_id, parent_engagement_id, property_id, key_reference,
        raw_date_received_from_tenant + o.k_off AS date_received_from_tenant,
        raw_outgoing_inspection_date + o.k_off AS outgoing_inspection_date,
        raw_contractor_notified_date + o.k_off AS contractor_notified_date,
        raw_contractor_collect_key_date + o.k_off AS contractor_collect_key_date,
        raw_contractor_return_key_date + o.k_off AS contractor_return_key_date,
        raw_date_received_from_tenant, raw_outgoing_inspection_date, raw_contractor_notified_date,
        raw_contractor_collect_key_date, raw_contractor_return_key_date,
        coalesce(raw_date_received_from_tenant, raw_outgoing_inspection_date, raw_contractor_notified_date,
                 raw_contractor_collect_key_date, raw_contractor_return_key_date) + o.k_off AS key_anchor_date,
        coalesce(raw_date_received_from_tenant, raw_outgoing_inspection_date, raw_contractor_notified_date,
                 raw_contractor_collect_key_date, raw_contractor_return_key_date) AS raw_key_anchor_date,
        to_lockbox_onsite, contractor_name_comments, new_activated_property, vacancy_exemptions_code,
        vacancy_exemptions_desc, property_condition_code, property_condition
    FROM key_raw CROSS JOIN o
),
tord AS (
    SELECT t.property_id, t.tenancy_id, t.tenancy_start_date, t.tenancy_end_date,
           t.tenancy_end_reason_code, t.tenancy_end_reason,
           lead(t.tenancy_id) OVER w AS n_id,
           lead(t.tenancy_start_date) OVER w AS n_start,
           lead(t.tenancy_end_date) OVER w AS n_end,
           row_number() OVER w AS rn
    FROM ten t
    WHERE t.property_id IN (SELECT property_id FROM prop)
    WINDOW w AS (PARTITION BY t.property_id ORDER BY t.tenancy_start_date ASC NULLS LAST, t.tenancy_id ASC)
),
gaps_raw AS (
    SELECT t.property_id, 'tenancy_end' AS vacancy_origin,
           t.tenancy_end_date + o.a AS vacancy_start_date,
           CASE WHEN t.n_start IS NOT NULL THEN t.n_start + (o.b + 1) ELSE cfg.s END AS raw_end,
           t.tenancy_id AS vacancy_start_tenancy_id,
           t.tenancy_start_date AS vacancy_start_tenancy_start_date,
           t.tenancy_end_date AS vacancy_start_tenancy_end_date,
           t.n_id AS vacancy_end_tenancy_id,
           t.n_start AS vacancy_end_tenancy_start_date,
           t.n_end AS vacancy_end_tenancy_end_date,
           t.tenancy_end_reason_code AS vacancy_reason_code,
           t.tenancy_end_reason AS vacancy_reason
    FROM tord t CROSS JOIN o CROSS JOIN cfg
    WHERE t.tenancy_end_date IS NOT NULL
    UNION ALL
    SELECT p.property_id, 'property_start',
           p.property_start_date + o.d,
           CASE WHEN f.tenancy_start_date IS NOT NULL THEN f.tenancy_start_date + (o.b + 1) ELSE cfg.s END,
           NULL, NULL, NULL,
           f.tenancy_id, f.tenancy_start_date, f.tenancy_end_date,
           'NEW_PROPERTY', 'Initial vacancy before first tenancy'
    FROM prop p
    LEFT JOIN (SELECT * FROM tord WHERE rn = 1) f ON f.property_id = p.property_id
    CROSS JOIN o CROSS JOIN cfg
),
gaps AS (
    SELECT g.property_id, g.vacancy_origin, g.vacancy_start_date,
           CASE WHEN p.property_end_date IS NOT NULL AND p.property_end_date + o.c < g.raw_end
                THEN p.property_end_date + o.c ELSE g.raw_end END AS vacancy_end_exclusive,
           g.vacancy_start_tenancy_id, g.vacancy_start_tenancy_start_date, g.vacancy_start_tenancy_end_date,
           g.vacancy_end_tenancy_id, g.vacancy_end_tenancy_start_date, g.vacancy_end_tenancy_end_date,
           g.vacancy_reason_code, g.vacancy_reason
    FROM gaps_raw g JOIN prop p ON p.property_id = g.property_id CROSS JOIN o
),
gaps_kept AS (
    SELECT * FROM gaps
    WHERE vacancy_start_date IS NOT NULL AND vacancy_start_date < vacancy_end_exclusive
),
vac AS (
    SELECT
        'VIC-' || g.property_id || '-' || strftime(g.vacancy_start_date, '%Y%m%d') || '-'
            || CASE WHEN g.seq < 10000 THEN lpad(CAST(g.seq AS VARCHAR), 4, '0') ELSE CAST(g.seq AS VARCHAR) END AS vacancy_id,
        g.property_id, g.vacancy_origin, g.vacancy_start_date, g.vacancy_end_exclusive,
        g.vacancy_start_tenancy_id, g.vacancy_start_tenancy_start_date, g.vacancy_start_tenancy_end_date,
        g.vacancy_end_tenancy_id, g.vacancy_end_tenancy_start_date, g.vacancy_end_tenancy_end_date,
        g.vacancy_reason_code, g.vacancy_reason,
        p.property_number, p.property_short_address, p.entity, p.ownership, p.housing_program,
        p.property_type, p.property_program, p.property_program AS property_source, p.current_stage,
        CAST(g.seq AS BIGINT) AS vacancy_sequence,
        CAST(g.vacancy_end_exclusive - g.vacancy_start_date AS INTEGER) AS full_vacancy_days,
        g.vacancy_end_tenancy_id IS NULL AS is_open_vacancy,
        'VIC' AS report_state
    FROM (
        SELECT *, row_number() OVER (
            ORDER BY property_id, vacancy_start_date, vacancy_origin,
                     vacancy_start_tenancy_id ASC NULLS LAST, vacancy_end_tenancy_id ASC NULLS LAST
        ) AS seq
        FROM gaps_kept
    ) g
    JOIN prop p ON p.property_id = g.property_id
),
vint AS (
    SELECT v.*, coalesce(v.void_end_date, cfg.s) AS void_end_exclusive, 'VIC' AS report_state
    FROM vd v CROSS JOIN cfg
    WHERE v.property_id IN (SELECT property_id FROM prop)
      AND v.void_start_date IS NOT NULL
      AND v.void_start_date < coalesce(v.void_end_date, cfg.s)
),
dvoids AS (
    SELECT DISTINCT property_id, void_id, void_start_date, void_end_date, void_end_exclusive, void_reference,
           void_reason_code, void_reason, property_condition_code, property_condition, key_register_engagement_id
    FROM vint
),
vdays AS (
    SELECT v.vacancy_id, v.property_id,
           CAST(unnest(range(CAST(v.vacancy_start_date AS TIMESTAMP), CAST(v.vacancy_end_exclusive AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS vacancy_date
    FROM vac v
),
dayrows AS (
    SELECT d.vacancy_id, d.property_id, d.vacancy_date,
           x.void_id, x.void_reference, x.void_reason_code, x.void_reason,
           x.property_condition_code AS void_property_condition_code,
           x.property_condition AS void_property_condition,
           x.key_register_engagement_id,
           x.void_start_date AS _void_start, x.void_end_exclusive AS _void_end,
           CASE WHEN x.void_id IS NOT NULL THEN 'Untenantable' ELSE 'Tenantable' END AS day_type,
           1 AS vacancy_day_count,
           CASE WHEN x.void_id IS NOT NULL THEN 0 ELSE 1 END AS tenantable_day_count,
           CASE WHEN x.void_id IS NOT NULL THEN 1 ELSE 0 END AS untenantable_day_count,
           0 AS other_day_count
    FROM vdays d
    LEFT JOIN dvoids x
      ON x.property_id = d.property_id AND x.void_start_date <= d.vacancy_date AND d.vacancy_date < x.void_end_exclusive
),
window_rows AS (
    SELECT r.* FROM dayrows r CROSS JOIN cfg WHERE r.vacancy_date BETWEEN cfg.w_first AND cfg.w_last
),
vac_window AS (
    SELECT w.vacancy_id,
           CAST(sum(vacancy_day_count) AS BIGINT) AS vacancy_days,
           CAST(sum(tenantable_day_count) AS BIGINT) AS tenantable_days,
           CAST(sum(untenantable_day_count) AS BIGINT) AS untenantable_days,
           CAST(sum(other_day_count) AS BIGINT) AS other_days
    FROM window_rows w
    GROUP BY w.vacancy_id
),
vac_window_attr AS (
    SELECT vw.*, v.entity, v.ownership, v.housing_program, v.property_source, v.property_id
    FROM vac_window vw JOIN vac v ON v.vacancy_id = vw.vacancy_id
)
