WITH quotes AS (
  SELECT f AS from_currency, t AS to_currency, d AS quoted_on, r AS rate FROM (
    SELECT *, row_number() OVER (PARTITION BY f, t, d ORDER BY src_file DESC, r DESC) AS rn FROM (
      SELECT nullif(upper(trim(from_currency, ' ')), '') AS f, nullif(upper(trim(to_currency, ' ')), '') AS t, src_file,
             CASE WHEN regexp_full_match(rate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rate_date, '%Y-%m-%d')::DATE END AS d,
             TRY_CAST(replace(trim(rate, ' '), ',', '.') AS DECIMAL(18,8)) AS r
      FROM raw_exchange_rates)
    WHERE f IS NOT NULL AND t IS NOT NULL AND d IS NOT NULL AND r > 0) WHERE rn = 1),
pairs AS (SELECT DISTINCT from_currency, to_currency FROM quotes)
SELECT c.date AS rate_date, p.from_currency, p.to_currency, q.rate, q.quoted_on
FROM (SELECT date, from_currency, to_currency FROM slv_date, pairs) c
JOIN pairs p USING (from_currency, to_currency)
JOIN quotes q ON q.from_currency = p.from_currency AND q.to_currency = p.to_currency
  AND q.quoted_on = (SELECT max(quoted_on) FROM quotes z WHERE z.from_currency = c.from_currency AND z.to_currency = c.to_currency AND z.quoted_on <= c.date)
