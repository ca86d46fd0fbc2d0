SELECT entity, vacancy_count, le_21_count, gt_21_count, le_48_count, gt_48_count, pct_le_21, pct_le_48
FROM (SELECT entity, CAST(count(*) AS BIGINT) AS vacancy_count,
       CAST(coalesce(sum(vacancy_days), 0) AS BIGINT) AS vacancy_days,
       CAST(coalesce(sum(tenantable_days), 0) AS BIGINT) AS tenantable_days,
       CAST(coalesce(sum(untenantable_days), 0) AS BIGINT) AS untenantable_days,
       CAST(coalesce(sum(other_days), 0) AS BIGINT) AS other_days,
       CASE WHEN count(*) > 0 THEN CAST(sum(vacancy_days) AS DOUBLE) / count(*) END AS average_vacancy_days,
       CAST(count(*) FILTER (WHERE vacancy_days <= 21) AS BIGINT) AS le_21_count,
       CAST(count(*) FILTER (WHERE vacancy_days > 21) AS BIGINT) AS gt_21_count,
       CAST(count(*) FILTER (WHERE vacancy_days <= 48) AS BIGINT) AS le_48_count,
       CAST(count(*) FILTER (WHERE vacancy_days > 48) AS BIGINT) AS gt_48_count,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE vacancy_days <= 21) AS DOUBLE) / count(*) END AS pct_le_21,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE vacancy_days <= 48) AS DOUBLE) / count(*) END AS pct_le_48 FROM vac_window_attr GROUP BY entity)
