"""Scalar helpers on hand-worked cases."""

import datetime as dt

from pyspark.sql import functions as F

from opsledger.functions import readings, text, time


def one(spark, col, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(col(F.col("x")).alias("y")).first()["y"]


def test_truncate_then_strip(spark):
    raw = "é" + "a" * 200
    assert one(spark, text.clean_text, raw) == "a" * 189
    assert one(spark, lambda c: text.clean_text(c, text.LONG_TEXT_LENGTH), raw) == "a" * 200
    assert one(spark, text.clean_text, None) is None
    assert one(spark, text.clean_text, "") == ""


def test_strip_removes_tabs_newlines_and_non_ascii(spark):
    assert one(spark, text.strip_non_ascii, "a\tb\ncé\U0001F600~\x7f") == "abc~\x7f"


def test_blank_handling(spark):
    assert one(spark, text.null_if_blank, "  ") is None
    assert one(spark, text.null_if_empty, "  ") == "  "
    assert one(spark, text.null_if_empty, "") is None
    assert one(spark, lambda c: text.fill_default(c, blank_is_null=True), " ") == "Not Available"
    assert one(spark, text.fill_default, "") == ""


def test_blanks_to_null_keeps_whitespace(spark):
    df = spark.createDataFrame([("", "  ", float("nan"), 1.0)], "a string, b string, c double, d double")
    row = text.blanks_to_null(df).first()
    assert (row.a, row.b, row.c, row.d) == (None, "  ", None, 1.0)


def test_utc_to_sydney_observes_daylight_saving(spark):
    assert one(spark, time.utc_to_local, "2024-04-06 15:30:00") == dt.datetime(2024, 4, 7, 2, 30)
    assert one(spark, time.utc_to_local, "2024-04-06 16:30:00") == dt.datetime(2024, 4, 7, 2, 30)
    assert one(spark, time.utc_to_local, "") is None
    assert one(spark, time.utc_to_local, "2024-02-30 10:00:00") is None


def test_utc_text_to_instant(spark):
    assert one(spark, time.utc_text_to_instant, "2024-01-31 14:00:00") == dt.datetime(2024, 1, 31, 14, 0)
    assert one(spark, time.utc_text_to_instant, "31-01-2024 14:00:00") is None
    assert one(spark, time.utc_text_to_instant, "") is None


def test_display_date(spark):
    assert one(spark, time.parse_display_date, "03-02-2024 23:00:00") == dt.date(2024, 2, 3)
    assert one(spark, time.parse_display_date, "") is None


def test_modified_at_rounds_half_up_and_ignores_offset(spark):
    assert one(spark, time.parse_modified_at, "2024-01-01T00:00:00.1234567+10:00") == \
        dt.datetime(2024, 1, 1, 0, 0, 0, 123457)
    assert one(spark, time.parse_modified_at, "2024-01-01T00:00:00.1234564Z") == \
        dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert one(spark, time.parse_modified_at, "2023-12-31T23:59:59.9999995Z") == dt.datetime(2024, 1, 1)
    assert one(spark, time.parse_modified_at, "2024-01-01T00:00:00Z") is None
    assert one(spark, time.parse_modified_at, "2024-01-01T00:00:00.123Z") is None


def test_short_modified_times(spark):
    parse = lambda text: one(spark, time.parse_any_modified_at, text)
    assert parse("2024-01-22T22:22:00.511Z") == dt.datetime(2024, 1, 22, 22, 22, 0, 511000)
    assert parse("2024-01-22T22:22:00Z") == parse("2024-01-22T22:22:00") == dt.datetime(2024, 1, 22, 22, 22)
    assert parse("2024-01-01T00:00:00.1234567+10:00") == dt.datetime(2024, 1, 1, 0, 0, 0, 123457)
    assert parse("2024-01-01T00:00:00.5+10:00") is parse("2024-02-30T00:00:00Z") is parse("") is None
    assert one(spark, time.parse_modified_at, "") is None
    assert one(spark, time.parse_modified_at, None) is None


def test_offset_text(spark):
    assert one(spark, time.utc_offset_text, "2024-01-01T00:00:00.1234567+10:00") == "+10:00"
    assert one(spark, time.utc_offset_text, "2024-01-01T00:00:00Z") == ""
    assert one(spark, time.utc_offset_text, None) is None


def test_format_duration(spark):
    assert one(spark, time.format_duration, 90061, "long") == "1d 1h 1m 1s"
    assert one(spark, time.format_duration, 0, "long") == "0d 0h 0m 0s"
    assert one(spark, time.format_duration, 1500, "long") == "0d 0h 25m 0s"


def test_report_month():
    assert time.report_month(dt.date(2024, 3, 15)) == (dt.date(2024, 2, 1), 1706745600, 1709251200)
    assert time.report_month(dt.date(2024, 1, 10))[0] == dt.date(2023, 12, 1)


def test_snapshot_date(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 14, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    folder, stamp = time.snapshot_date(F.col("ts"))
    assert tuple(df.select(folder, stamp).first()) == ("2024/02/01", "20240201")


def test_host_status(spark):
    cases = {"No Data": "Down", None: "Up", "359": "Up", "360": "Down", "359.9": "Up", "Infinity": "Down"}
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = {r.x: r.s for r in df.select("x", readings.host_status(F.col("x")).alias("s")).collect()}
    assert got == cases


def test_finite_reading(spark):
    df = spark.createDataFrame([("12.5",), ("No Data",), ("Infinity",), ("NaN",), (None,), ("-3",)], "x string")
    got = [r.y for r in df.select(readings.finite_reading(F.col("x")).alias("y")).collect()]
    assert got == [12.5, None, None, None, None, -3.0]


def test_datapoint_by_name(spark):
    df = spark.createDataFrame([(["a", "b"], ["1", "2"])], "names array<string>, vals array<string>")
    row = df.select(readings.datapoint(F.col("vals"), F.col("names"), "b").alias("b"),
                    readings.datapoint(F.col("vals"), F.col("names"), "zz").alias("z")).first()
    assert (row.b, row.z) == ("2", None)


def test_report_id_and_metric_or_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "router-1", None)], "m date, n string, v double")
    row = df.select(readings.report_id(F.col("m"), F.col("n")).alias("id"),
                    readings.metric_or_zero(F.col("v")).alias("z")).first()
    assert (row.id, row.z) == ("01_01_2024_router-1", 0.0)


def test_no_data_can_be_skipped(spark):
    assert one(spark, lambda c: readings.is_down(c, no_data="skip"), "No Data") is False
    assert one(spark, readings.is_down, "No Data") is True
