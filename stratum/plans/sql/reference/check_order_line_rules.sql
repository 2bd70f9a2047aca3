SELECT r.rule, count(f.rule)::BIGINT AS line_count, count(DISTINCT f.order_id)::BIGINT AS order_count
FROM (VALUES ('ts_missing'), ('ts_date_mismatch'), ('discount_out_of_range'), ('tax_missing'), ('tax_negative'),
             ('price_zero'), ('date_before_2000')) r(rule)
LEFT JOIN (
  SELECT order_id, rule FROM slv_lines l, LATERAL (VALUES
    ('ts_missing', l.order_ts IS NULL),
    ('ts_date_mismatch', l.order_ts IS NOT NULL AND l.order_ts::DATE <> l.order_date),
    ('discount_out_of_range', coalesce(l.discount_pct < 0 OR l.discount_pct > 100, false)),
    ('tax_missing', l.tax_amount IS NULL),
    ('tax_negative', coalesce(l.tax_amount < 0, false)),
    ('price_zero', l.unit_price = 0),
    ('date_before_2000', l.order_date < DATE '2000-01-01')) AS v(rule, broken)
  WHERE broken) f ON f.rule = r.rule
GROUP BY r.rule
