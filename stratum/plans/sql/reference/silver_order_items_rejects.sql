SELECT order_id, item_seq, reason, raw_quantity, raw_unit_price, _source_file FROM line_checked WHERE reason IS NOT NULL
