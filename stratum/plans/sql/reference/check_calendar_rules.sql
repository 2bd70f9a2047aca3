SELECT date AS date_text, rule, stated_value FROM (
  SELECT date, d, y, q, w, year, day_name, quarter, week_of_year FROM (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(date, '%d-%m-%Y')::DATE END AS d,
      CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS y, CASE WHEN regexp_full_match(trim(quarter, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(quarter, ' ') AS INTEGER) END AS q, CASE WHEN regexp_full_match(trim(week_of_year, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(week_of_year, ' ') AS INTEGER) END AS w FROM raw_dates)) r,
  LATERAL (VALUES
    ('bad_date', r.d IS NULL, NULL::VARCHAR),
    ('year_mismatch', r.d IS NOT NULL AND coalesce(r.y <> year(r.d), true), r.year),
    ('day_name_mismatch', r.d IS NOT NULL AND coalesce(lower(trim(r.day_name, ' ')) <> lower(dayname(r.d)), true), r.day_name),
    ('quarter_mismatch', r.d IS NOT NULL AND coalesce(r.q <> quarter(r.d), true), r.quarter),
    ('negative_week', r.d IS NOT NULL AND coalesce(r.w < 0, true), r.week_of_year),
    ('week_mismatch', r.d IS NOT NULL AND coalesce(abs(r.w) <> weekofyear(r.d), true), r.week_of_year)
  ) AS v(rule, broken, stated_value)
WHERE broken
