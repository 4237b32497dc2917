"""Column rules on small hand-made rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from shoreline.functions import rules as R


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_id(spark):
    got = _one(spark, ["123", " 0042 ", "123x", "", None, "+5", "99999999999999999999", "12\n"], R.parse_id)
    assert got == [123, 42, None, None, None, None, None, None]


def test_fact_dates_first_format_wins(spark):
    got = _one(spark, ["03-04-2022", "03-25-2022", "03/25/2022", "31-02-2022", "2022-3-4", "2022/03/04",
                       "20220304", " 2022-03-04", "2022-03-04 10:00:00", None], R.parse_date)
    d = dt.date
    assert got == [d(2022, 4, 3), d(2022, 3, 25), None, None, None, d(2022, 3, 4), d(2022, 3, 4), None, None, None]


def test_fact_dates_are_real_days(spark):
    got = _one(spark, ["29-02-2024", "29-02-2023", "12-31-2020", "00-05-2020", "05-00-2020", "20201301", "0001/01/01"], R.parse_date)
    d = dt.date
    assert got == [d(2024, 2, 29), None, d(2020, 12, 31), None, None, None, d(1, 1, 1)]
    assert _one(spark, ["3 2024", "2024-03-04"], lambda c: R.parse_date(c, ["M yyyy", "yyyy-MM-dd"]))[1] == d(2024, 3, 4)


def test_date_shapes_match_strict_patterns():
    assert R.date_shape("yyyy/MM/dd") == r"^\d{4}/\d{2}/\d{2}\z"
    assert R.date_shape("yyyyMMdd") == r"^\d{4}\d{2}\d{2}\z"
    assert R.date_shape("EEE yyyy") is None


def test_amounts(spark):
    got = _one(spark, [None, "", "-1", "abc", "NaN", "Infinity", "1,250.00", "12.50", " 7 ", "-0"], R.clean_amount)
    assert got == [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 12.5, 7.0, 0.0]


def test_names_and_case(spark):
    assert _one(spark, ["  hugo   QUARRY ", "o'brien-smith", "Mira\tPellow"], R.clean_name) == \
        ["Hugo Quarry", "O'brien-smith", "Mira Pellow"]
    assert _one(spark, [" shipped ", "COMPLETE", None], R.title_case) == [" Shipped ", "Complete", None]


def test_gender(spark):
    vals = ["f", " F ", "FEMALE", "m", "Male", "other", "x", None]
    assert _one(spark, vals, R.gender_strict) == \
        ["Female", "Female", "Female", "Male", "Male", "Unknown", "Unknown", "Unknown"]
    assert _one(spark, vals, R.gender_lenient) == \
        ["Female", " F ", "Female", "Male", "Male", "Other", "X", "Unknown"]


def test_email(spark):
    # Addresses below are made up for the test.
    vals = ["a.b@mail.example", "A.B@MAIL.EXAMPLE", "a@b", "a@@b.com", "a@b.c", "a@b.com\n", None]
    assert _one(spark, vals, R.valid_email) == [True, True, False, False, False, False, False]


def test_sequence_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2023-01-01 08:00:00",), ("2023-01-01T08:00:00",), ("2023-01-01",),
                                    ("2023-13-01",), ("01/02/2023 10:00",), (None,)], "s string")
        got = [r[0] for r in df.select(F.unix_seconds(R.parse_sequence("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = 1672531200  # 2023-01-01T00:00:00Z
    assert got == [base + 8 * 3600, base + 8 * 3600, base, None, None, None]


def test_aliases(spark):
    got = _one(spark, ["creditcard", "CreditCard", "Debit Card", "upi", None], R.map_aliases)
    assert got == ["Credit Card", "Credit Card", "Debit Card", "Upi", None]


def test_amounts_are_decimal_text_only(spark):
    got = _one(spark, ["12d", "12f", "0x1p3", "1e3", " 12.5 ", "-1", "Infinity", None], R.clean_amount)
    assert got == [0.0, 0.0, 0.0, 1000.0, 12.5, 0.0, 0.0, 0.0]
