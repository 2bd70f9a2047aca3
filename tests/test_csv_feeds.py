"""Reading CSV feeds with a declared schema: the rules a bronze load relies on.
All rows below are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from stratum.sources.feeds import BRANDS, DATE, ORDER_ITEMS
from stratum.sources.readers import read_csv_feed


def write(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return path


def test_null_key_loads_and_columns_bind_by_position(spark, tmp_path):
    write(tmp_path, "a.csv", "brand_code,brand_name,category_code\n,Nameless,TOY\n")
    write(tmp_path, "b.csv", "category_code,brand_code,brand_name\nTOY,ABCD,Swapped\n")
    rows = {tuple(r[:3]) for r in read_csv_feed(spark, f"{tmp_path}/*.csv", BRANDS).collect()}
    assert (None, "Nameless", "TOY") in rows
    assert ("TOY", "ABCD", "Swapped") in rows


def test_unparseable_numbers_become_null_and_rows_stay(spark, tmp_path):
    write(tmp_path, "d.csv", "date,year,day_name,quarter,week_of_year\n01-01-2024,2024,Monday,Two,2.0\n"
                             "02-01-2024,2024,Tuesday,1, 7\n")
    rows = read_csv_feed(spark, f"{tmp_path}/*.csv", DATE).orderBy("date").collect()
    assert [(r.quarter, r.week_of_year) for r in rows] == [(None, None), (1, None)]


def test_short_rows_pad_and_long_rows_truncate(spark, tmp_path):
    write(tmp_path, "a.csv", "brand_code,brand_name,category_code\nAAAA\nBBBB,Bee,TOY,extra\n")
    rows = sorted(tuple(r[:3]) for r in read_csv_feed(spark, f"{tmp_path}/*.csv", BRANDS).collect())
    assert rows == [("AAAA", None, None), ("BBBB", "Bee", "TOY")]


def test_padding_kept_empty_is_null_blank_lines_skipped(spark, tmp_path):
    write(tmp_path, "a.csv", 'brand_code,brand_name,category_code\nAAAA,  Padded ,""\n\nBBBB,"a, b",\n')
    rows = sorted(tuple(r[:3]) for r in read_csv_feed(spark, f"{tmp_path}/*.csv", BRANDS).collect())
    assert rows == [("AAAA", "  Padded ", None), ("BBBB", "a, b", None)]


def test_glob_skips_other_files_and_missing_folder_fails(spark, tmp_path):
    write(tmp_path, "a.csv", "brand_code,brand_name,category_code\nAAAA,A,TOY\n")
    write(tmp_path, "notes.txt", "brand_code,brand_name,category_code\nXXXX,X,TOY\n")
    write(tmp_path, "nested/b.csv", "brand_code,brand_name,category_code\nYYYY,Y,TOY\n")
    write(tmp_path, "h.csv", "brand_code,brand_name,category_code\n")
    assert [r.brand_code for r in read_csv_feed(spark, f"{tmp_path}/*.csv", BRANDS).collect()] == ["AAAA"]
    with pytest.raises(AnalysisException):
        read_csv_feed(spark, f"{tmp_path}/absent/*.csv", BRANDS).collect()


def test_source_file_is_uri_and_load_time_is_one_value(spark, tmp_path):
    write(tmp_path, "my file.csv", "brand_code,brand_name,category_code\nAAAA,A,TOY\n")
    write(tmp_path, "b.csv", "brand_code,brand_name,category_code\nBBBB,B,TOY\n")
    df = read_csv_feed(spark, f"{tmp_path}/*.csv", BRANDS)
    rows = df.collect()
    assert any(r._source_file.startswith("file:") and "my%20file.csv" in r._source_file for r in rows)
    assert len({r.ingested_at for r in rows}) == 1


def test_order_line_types(spark, tmp_path):
    header = ",".join(ORDER_ITEMS.columns)
    write(tmp_path, "o.csv", header + "\n2024-01-01,2024-01-01 10:00:00,CU1,7,1,PR1, 3,USD,$3,10%,1.5,web,\n")
    r = read_csv_feed(spark, f"{tmp_path}/*.csv", ORDER_ITEMS).first()
    assert (r.order_id, r.item_seq, r.quantity, r.unit_price, r.tax_amount) == (7, 1, None, None, 1.5)


def test_malformed_csv_rows_reported_with_their_file(spark, tmp_path):
    from stratum.plans.checks import malformed_csv_rows

    write(tmp_path, "d.csv", "date,year,day_name,quarter,week_of_year\n01-01-2024,2024,Monday,1,-1\n"
                             "02-01-2024,2024,Tuesday,Two,-1\n03-01-2024,2024\n")
    rows = malformed_csv_rows(spark, f"{tmp_path}/*.csv", DATE).collect()
    assert sorted(r.raw_text for r in rows) == ["02-01-2024,2024,Tuesday,Two,-1", "03-01-2024,2024"]
    assert all(r.source_file.endswith("d.csv") for r in rows)


def test_doubled_quotes_need_quote_as_escape(spark, tmp_path):
    write(tmp_path, "q.csv", 'brand_code,brand_name,category_code\nAAAA,"Say ""hi""",TOY\n')
    plain = read_csv_feed(spark, f"{tmp_path}/*.csv", BRANDS).first().brand_name
    escaped = read_csv_feed(spark, f"{tmp_path}/*.csv", BRANDS, options={"escape": '"'}).first().brand_name
    assert escaped == 'Say "hi"'
    assert plain != escaped
