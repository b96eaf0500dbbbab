"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow.functions import text
from furrow.functions import (
    address_key,
    clean_text,
    full_address_key,
    is_po_box,
    match_name,
    pad_code,
    parse_amount,
    parse_mdy,
    split_coordinates,
    state_name,
    to_flag,
    tract_geoid,
    zip5,
)


# Names, addresses and codes below are made up for the test.


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_text_collapses_unicode_space_and_nulls_empty(spark):
    values = ["  a  b  ", "\t\n", "", None, "x y"]
    assert one_col(spark, values, clean_text) == ["a b", None, None, None, "x y"]


def test_clean_text_is_idempotent(spark):
    values = ["  Ab  c ", "plain", None, "   "]
    once = one_col(spark, values, clean_text)
    assert one_col(spark, once, clean_text) == once


def test_match_name_upper_cases_clean_text(spark):
    assert one_col(spark, [" smith farms ", "José  Ruiz"], match_name) == ["SMITH FARMS", "JOSÉ RUIZ"]


def test_zip5_takes_first_five_digit_run_and_never_pads(spark):
    values = ["12345-6789", "123456789", "54321.0", "2134", "ZIP 98765", None, ""]
    assert one_col(spark, values, zip5) == ["12345", "12345", "54321", None, "98765", None, None]


def test_parse_amount_reads_plain_decimals_only(spark):
    values = ["1234.50", "-12", "+.5", "1,234.50", "$12.00", "n/a", "PENDING", "-", "", None, "0", " 7 "]
    assert one_col(spark, values, parse_amount) == [1234.5, -12.0, 0.5, None, None, None, None, None, None, None,
                                                   0.0, 7.0]


def test_parse_mdy_formats_and_impossible_dates(spark):
    values = ["9/10/2018", "09/10/2018", "2018-09-10", "09-10-2018", "9/10/18", "2019-02-03 00:00:00",
              "2/30/2019", "12/31/69", "1/1/68", "garbage", None]
    expected = [dt.date(2018, 9, 10)] * 5 + [dt.date(2019, 2, 3), None, dt.date(1969, 12, 31),
                                              dt.date(2068, 1, 1), None, None]
    assert one_col(spark, values, parse_mdy) == expected


def test_address_key_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame(
        [("1 Main St", "Town", "IA", "50001"), ("1 Main St", None, "IA", "50001")], "s string, c string, st string, z string"
    )
    got = [r[0] for r in df.select(address_key("s", "c", "st", "z")).collect()]
    assert got == ["1 MAIN ST, TOWN, IA, 50001", None]


def test_is_po_box_spellings(spark):
    values = ["P.O. Box 12", "P O BOX 3", "POBOX 4", "po box 5", "POST OFFICE BOX 6", "12 Box Rd", None]
    assert one_col(spark, values, is_po_box) == [True, True, True, True, False, False, False]


def test_split_coordinates_longitude_first(spark):
    df = spark.createDataFrame([("-93.5,41.2",), ("bad,41.0",), ("-90.1",), (None,)], "c string")
    lon, lat = split_coordinates("c")
    got = [tuple(r) for r in df.select(lon, lat).collect()]
    assert got == [(-93.5, 41.2), (None, 41.0), (-90.1, None), (None, None)]


def test_tract_geoid_pads_strips_dots_and_rejects_long_parts(spark):
    rows = [("19", "153", "0201.01", True), ("1", "5", "1", True), (None, None, None, True),
            ("19", "1530", "020101", True), ("19", "153", "020101", False)]
    df = spark.createDataFrame(rows, "s string, c string, t string, m boolean")
    got = [r[0] for r in df.select(tract_geoid("s", "c", "t", F.col("m"))).collect()]
    assert got == ["19153020101", "01005000001", "00000000000", None, None]


def test_pad_code_never_truncates(spark):
    assert one_col(spark, ["7", "12345678901", "123456789012"], lambda c: pad_code(c, 11)) == [
        "00000000007", "12345678901", "123456789012"]


def test_state_name_abbreviation_or_full_name_contiguous_only(spark):
    values = ["wi", "Wisconsin", " district of columbia ", "AK", "Hawaii", "PR", "GU", "XX", None]
    assert one_col(spark, values, state_name) == ["Wisconsin", "Wisconsin", "District of Columbia", None, None,
                                                  None, None, None, None]


def test_full_address_key_keeps_case(spark):
    df = spark.createDataFrame([("12 Oak  St", "Madison", "wi", "53703-1234"), ("1 A St", "Juneau", "AK", "99801")],
                               "s string, c string, st string, z string")
    got = [r[0] for r in df.select(full_address_key("s", "c", "st", "z")).collect()]
    assert got == ["12 Oak St, Madison, Wisconsin, 53703", None]


def test_to_flag_text_and_boolean(spark):
    assert one_col(spark, ["T", "true", "yes", "1", None], lambda c: to_flag(c, text=True)) == [
        True, True, False, False, False]
    assert one_col(spark, [True, False, None], to_flag, "boolean") == [True, False, False]


def test_snake_case_headers_and_repeats():
    from furrow.operators.ingest import snake_case

    assert snake_case(["State FSA Code", "Zip  Code", "zip_code", "", "Payee-Name"]) == [
        "state_fsa_code", "zip_code", "zip_code_2", "x", "payee_name"]


def test_cells_are_parsed_by_code_that_the_jvm_compiles(spark):
    cells = spark.range(1).select(F.col("id").cast("string").alias("c"))
    for parse in (text.parse_mdy, text.parse_amount, text.clean_text):
        stages = cells.select(parse("c"))._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
        assert sizes and max(sizes) < 8000  # bytes of a method beyond which the JVM only interprets it
