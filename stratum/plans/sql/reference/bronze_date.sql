SELECT date, year, day_name, CASE WHEN regexp_full_match(quarter, '[+-]?[0-9]+') THEN TRY_CAST(quarter AS INTEGER) END AS quarter, CASE WHEN regexp_full_match(week_of_year, '[+-]?[0-9]+') THEN TRY_CAST(week_of_year AS INTEGER) END AS week_of_year, src_file AS _source_file FROM raw_dates
