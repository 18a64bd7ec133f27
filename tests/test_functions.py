"""Column helpers: rounding, division policies, CSV fields, names and number text."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from surgeline.functions.names import clean_country, clean_province, fold_name
from surgeline.functions.ratios import ieee_divide, round_ratio, summary_factor, summary_ratio
from surgeline.functions.text import count_value, csv_fields, double_text, unclosed_quote, unquote


def _one(spark, expr, schema, *values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("out")).first().out


def test_rounding_is_half_even_on_binary_values(spark):
    # x * 100 is rounded first, as NumPy does: 2.675 * 100 is exactly 267.5 in binary.
    cases = {3.625: 3.62, 23 / 40: 0.57, 0.125: 0.12, -0.001: 0.0, 1.005: 1.0, 2.675: 2.68}
    for x, expected in cases.items():
        assert _one(spark, round_ratio(F.col("x")), "x double", x) == expected


def test_summary_ratios_null_rules(spark):
    schema = "n bigint, d bigint"
    assert _one(spark, summary_ratio(F.col("n"), F.col("d")), schema, 5, 0) is None
    assert _one(spark, summary_ratio(F.col("n"), F.col("d")), schema, 0, 0) is None
    assert _one(spark, summary_ratio(F.col("n"), F.col("d")), schema, -14, 839) == -0.02
    assert _one(spark, summary_factor(F.col("n"), F.col("d")), schema, -14, 66) is None
    assert _one(spark, summary_factor(F.col("n"), F.col("d")), schema, -1, -2) == 0.5
    factor = _one(spark, summary_factor(F.col("n"), F.col("d")), schema, -1, 1000)
    assert factor == 0.0 and math.copysign(1, factor) == 1


def test_ieee_division(spark):
    schema = "n double, d double"
    assert _one(spark, ieee_divide(F.col("n"), F.col("d")), schema, 3.0, 0.0) == math.inf
    assert _one(spark, ieee_divide(F.col("n"), F.col("d")), schema, -3.0, 0.0) == -math.inf
    assert _one(spark, ieee_divide(F.col("n"), F.col("d")), schema, 3.0, -0.0) == -math.inf
    assert _one(spark, ieee_divide(F.col("n"), F.col("d")), schema, 0.0, 0.0) is None
    assert _one(spark, ieee_divide(F.col("n"), F.col("d")), schema, math.inf, math.inf) is None
    assert _one(spark, ieee_divide(F.col("n"), F.col("d")), schema, 1.0, 4.0) == 0.25


def test_csv_fields(spark):
    def fields(line):
        return _one(spark, F.transform(csv_fields(F.col("l")), unquote), "l string", line)

    assert fields("a,,b") == ["a", "", "b"]
    assert fields("") == [""]
    assert fields(",x") == ["", "x"]
    assert fields('"Korea, South",7') == ["Korea, South", "7"]
    assert fields('"say ""hi""",x') == ['say "hi"', "x"]
    assert fields('"open, to end') == ["open, to end"]
    assert _one(spark, F.exists(csv_fields(F.col("l")), unclosed_quote), "l string", '"open, to end')
    assert not _one(spark, F.exists(csv_fields(F.col("l")), unclosed_quote), "l string", '"a""b",c')


def test_counts(spark):
    values = {"7": 7, "7.0": 7, "28.00": 28, "": None, "NA": None, "12x": None, "-3": -3}
    for text, expected in values.items():
        assert _one(spark, count_value(F.col("t")), "t string", text) == expected


def test_names(spark):
    schema = "n string"
    assert _one(spark, clean_country(F.col("n")), schema, "Mainland China") == "China"
    assert _one(spark, clean_country(F.col("n")), schema, "mainland china") == "mainland china"
    assert _one(spark, clean_country(F.col("n")), schema, "Korea, South") == "Korea - South"
    assert _one(spark, clean_province(F.col("n")), schema, "a,b") == "a,b"
    assert _one(spark, clean_country(F.col("n")), schema, None) is None
    # A decomposed accent (e + combining acute) folds to the composed lower-case form.
    assert _one(spark, fold_name(F.col("n")), schema, " CéLIA ") == "célia"


def test_double_text(spark):
    cases = [(2.0, "2.0", "2"), (0.57, "0.57", "0.57"), (-1.0, "-1.0", "-1"), (12345678.5, "12345678.5", "12345678.5")]
    for x, kept, plain in cases:
        assert _one(spark, double_text(F.col("x")), "x double", x) == kept
        assert _one(spark, double_text(F.col("x"), keep_point=False), "x double", x) == plain
