SELECT customer_id, valid_from, phone, country_code, country, state,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, src_file) AS valid_to,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, src_file) IS NULL AS is_current
FROM (
  SELECT *, lag(ROW(phone, country_code, country, state)) OVER (PARTITION BY customer_id ORDER BY valid_from, src_file) AS prev
  FROM (
    SELECT cid AS customer_id, src_file, try_strptime(regexp_extract(src_file, 'customers_([0-9]{4}-[0-9]{2})', 1), '%Y-%m')::DATE AS valid_from,
           trim(phone, ' ') AS phone, upper(trim(country_code, ' ')) AS country_code, trim(country, ' ') AS country, trim(state, ' ') AS state
    FROM (SELECT *, row_number() OVER (PARTITION BY cid, src_file ORDER BY
            (phone IS NULL)::INT + (country_code IS NULL)::INT + (country IS NULL)::INT + (state IS NULL)::INT,
            phone DESC NULLS LAST, country_code DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST) AS rn
          FROM cust_rows WHERE cid IS NOT NULL) WHERE rn = 1))
WHERE prev IS NULL OR prev IS DISTINCT FROM ROW(phone, country_code, country, state)
