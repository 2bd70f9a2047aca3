WITH c AS (SELECT *, nullif(upper(trim(customer_id, ' ')), '') AS cid FROM raw_customers WHERE NOT (customer_id IS NULL OR regexp_full_match(customer_id, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*'))),
f AS (
  SELECT cid, rule FROM c, LATERAL (VALUES
    ('code_not_upper', coalesce(country_code <> upper(trim(country_code, ' ')), false)),
    ('code_not_two_letters', coalesce(NOT regexp_full_match(trim(country_code, ' '), '[A-Za-z]{2}'), false)),
    ('padded_text', coalesce(country <> trim(country, ' '), false) OR coalesce(state <> trim(state, ' '), false)),
    ('phone_missing', (phone IS NULL OR regexp_full_match(phone, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*'))),
    ('phone_few_digits', coalesce(length(regexp_replace(phone, '[^0-9]', '', 'g')) < 7, false)),
    ('state_missing', (state IS NULL OR regexp_full_match(state, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]*'))),
    ('id_not_clean', coalesce(customer_id <> upper(trim(customer_id, ' ')), false))) AS v(rule, broken)
  WHERE broken)
SELECT r.rule, count(f.rule)::BIGINT AS rows, count(DISTINCT f.cid)::BIGINT AS customers
FROM (VALUES ('code_not_upper'), ('code_not_two_letters'), ('padded_text'), ('phone_missing'), ('phone_few_digits'),
             ('state_missing'), ('id_not_clean')) r(rule) LEFT JOIN f ON f.rule = r.rule GROUP BY r.rule
