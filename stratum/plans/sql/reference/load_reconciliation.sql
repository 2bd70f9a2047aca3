SELECT fk.src_file, max(fk.landed_at) AS landed_at, sum(fk.n)::BIGINT AS rows, sum(fk.n - 1)::BIGINT AS copies,
  count(*) FILTER (WHERE c._source_file = fk.src_file AND c.reason IS NULL)::BIGINT AS kept,
  count(*) FILTER (WHERE c._source_file = fk.src_file AND c.reason IS NOT NULL)::BIGINT AS rejected,
  count(*) FILTER (WHERE c._source_file <> fk.src_file)::BIGINT AS superseded
FROM (SELECT src_file, order_id, item_seq, count(*) AS n, max(landed_at) AS landed_at FROM raw_order_items GROUP BY 1, 2, 3) fk
JOIN line_checked c ON c.order_id = fk.order_id AND c.item_seq = fk.item_seq
GROUP BY fk.src_file
