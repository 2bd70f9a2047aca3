SELECT try_strptime(regexp_extract(src_file, 'batch=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')::DATE AS batch_date,
    channel, count(*)::BIGINT AS lines, coalesce(sum(q), 0)::BIGINT AS units,
    count(*) FILTER (WHERE q IS NULL)::BIGINT AS bad_quantity_lines
FROM (SELECT *, CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS q FROM raw_order_items) GROUP BY 1, 2
