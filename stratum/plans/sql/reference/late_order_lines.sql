SELECT lateness_days, count(*)::BIGINT AS rows, count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT src_file)::BIGINT AS files
FROM (SELECT (landed_at::DATE - (CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dt, '%Y-%m-%d')::DATE END))::INTEGER AS lateness_days,
             order_id, src_file FROM raw_order_items)
WHERE lateness_days >= 1 GROUP BY 1
