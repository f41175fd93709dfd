"""Rounding, clamping, formats and ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from retainlens.functions import (
    clip,
    format_count,
    format_percent,
    member_code_from_key,
    normalize_code,
    normalize_label,
    round_half_even,
    unit_hash,
)


def test_round_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.545,), (0.575,), (1712.5,), (2.5,)], "x double")
    got = df.select(round_half_even("x", 2).alias("a"), round_half_even("x", 0).alias("b")).collect()
    assert [r["a"] for r in got[:2]] == [0.55, 0.57]
    assert [r["b"] for r in got[2:]] == [1712.0, 2.0]


def test_impact_arithmetic_keeps_operand_order(spark):
    df = spark.createDataFrame([(9,)], "n long")
    impact = round_half_even(F.col("n").cast("double") * F.lit(0.30) * F.lit(65.0), 0)
    assert df.select(impact.alias("v")).first()["v"] == 175.0


def test_formats(spark):
    df = spark.createDataFrame([(10000, 1712.5, 0.41666, 31.25 / 100)], "n long, s double, r double, t double")
    row = df.select(format_count("n").alias("a"), format_count("s").alias("b"),
                    format_percent("r").alias("c"), format_percent("t").alias("d")).first()
    assert (row["a"], row["b"], row["c"], row["d"]) == ("10,000", "1,712", "41.7%", "31.2%")


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (5.0,), (-5.0,)], "x double")
    assert [r["c"] for r in df.select(clip("x", -2, 2).alias("c")).collect()] == [None, 2.0, -2.0]


def test_member_codes_are_never_cut(spark):
    df = spark.createDataFrame([(0,), (41,), (1234567,)], "k long")
    assert [r["c"] for r in df.select(member_code_from_key("k").alias("c")).collect()] == [
        "M000000", "M000041", "M1234567"]


def test_label_normalization(spark):
    df = spark.createDataFrame([(" m000001\t", "\tHIGH  ")], "c string, b string")
    row = df.select(normalize_code("c").alias("c"), normalize_label("b").alias("b")).first()
    assert (row["c"], row["b"]) == ("M000001", "high")


def test_unit_hash_is_stable_and_in_range(spark):
    df = spark.range(1000).select(F.format_string("M%06d", "id").alias("m"))
    a = [r["h"] for r in df.select(unit_hash("split:", "m").alias("h")).collect()]
    b = [r["h"] for r in df.repartition(7).orderBy("m").select(unit_hash("split:", "m").alias("h")).collect()]
    assert a == b and all(0.0 <= v < 1.0 for v in a)
    assert 0.1 < sum(v < 0.2 for v in a) / 1000 < 0.3
