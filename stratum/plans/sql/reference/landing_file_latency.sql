SELECT b AS batch_date, count(DISTINCT src_file)::BIGINT AS files, count(*)::BIGINT AS lines,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
  min(epoch_us(landed_at) - epoch_us((b + 1)::TIMESTAMP)) / 3.6e9 AS first_hours_after_day,
  max(epoch_us(landed_at) - epoch_us((b + 1)::TIMESTAMP)) / 3.6e9 AS last_hours_after_day
FROM (SELECT *, try_strptime(regexp_extract(src_file, 'batch=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')::DATE AS b
      FROM raw_order_items)
GROUP BY b
