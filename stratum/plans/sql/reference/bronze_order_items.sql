SELECT dt, order_ts, customer_id, TRY_CAST(order_id AS INTEGER) AS order_id, item_seq, product_id,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity, unit_price_currency, CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(unit_price AS FLOAT) END AS unit_price, discount_pct,
    CASE WHEN regexp_full_match(tax_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(tax_amount AS FLOAT) END AS tax_amount, channel, coupon_code, src_file AS _source_file
FROM raw_order_items
