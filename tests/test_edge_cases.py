"""Hand-made rows for the semantics that are easy to get wrong."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from epiframe.functions import fatality_rate, format_fixed, round_measure, seeded_uniform
from epiframe.operators import diagnostics, quantiles
from epiframe.operators.cleaning import cast_columns
from epiframe.operators.features import index_categories
from epiframe.operators.ranking import global_row_number
from epiframe.operators.sampling import sample_per_group
from epiframe.sources.tables import COUNTRY_SNAPSHOT_SCHEMA

DAY = dt.date(2020, 7, 26)


def _snapshots(spark, rows):
    """Snapshot rows from (country, region, confirmed, deaths, recovered, week_change)."""
    full = []
    for country, region, confirmed, deaths, recovered, week in rows:
        full.append((country, DAY, confirmed, deaths, recovered, None, 0, 0, None, 0.0, None, None,
                     0, week, None, region))
    return spark.createDataFrame(full, COUNTRY_SNAPSHOT_SCHEMA)


def test_rate_guard(spark):
    df = spark.createDataFrame([(1, 0), (1, -5), (1, None), (None, 10), (1, 4)], "deaths long, confirmed long")
    got = [r[0] for r in df.select(fatality_rate()).collect()]
    assert got == [0.0, 0.0, 0.0, None, 25.0]


def test_rounding_is_half_away_from_zero_on_shortest_decimal(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (-0.125,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_measure("x")).collect()] == [1.01, 0.13, -0.13, 2.68]
    text = [r[0] for r in df.select(format_fixed("x", 2)).collect()]
    assert text == ["1.01", "0.13", "-0.13", "2.68"]
    nulls = spark.createDataFrame([(None,), (-1e-9,), (1234567.0,)], "x double")
    assert [r[0] for r in nulls.select(format_fixed("x", 6)).collect()] == ["NULL", "0.000000", "1234567.000000"]


def _preds(spark, model, actual, predicted):
    rows = [(model, i, float(a), float(p)) for i, (a, p) in enumerate(zip(actual, predicted))]
    return spark.createDataFrame(rows, "model string, record_id long, actual double, prediction double")


def test_histogram_edges_and_density(spark):
    # residuals 0, 1, 4 in four bins: the maximum falls in the last bin
    df = _preds(spark, "m", [0, 0, 0], [0, 1, 4])
    rows = diagnostics.residual_histogram(df, bins=4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 0, 1]
    assert sum(r["density"] * (r["bin_end"] - r["bin_start"]) for r in rows) == pytest.approx(1.0)


def test_flat_histogram_spans_one(spark):
    df = _preds(spark, "m", [0, 0], [5, 5])
    rows = diagnostics.residual_histogram(df, bins=30).orderBy("bin").collect()
    assert rows[0]["bin_start"] == 4.5 and rows[-1]["bin_end"] == pytest.approx(5.5)
    assert sum(r["count"] for r in rows) == 2 and len(rows) == 30


def test_negative_and_null_r2(spark):
    neg = diagnostics.model_metrics(_preds(spark, "m", [1, 2, 3], [3, 2, 1])).first()
    assert neg["r2"] == pytest.approx(-3.0)
    assert neg["rmse"] == pytest.approx(1.632993, abs=1e-6)
    flat = diagnostics.model_metrics(_preds(spark, "m", [1, 1], [1, 2])).first()
    assert flat["r2"] is None


def test_best_models_skip_null_and_break_ties_by_report_order(spark):
    metrics = spark.createDataFrame(
        [("Cross Validation", 3, 0.5, 1.0), ("Linear Regression", 3, 0.5, 1.0), ("Other", 3, None, 0.5)],
        "model string, rows long, r2 double, rmse double")
    got = {r["metric"]: r["model"] for r in diagnostics.best_models(metrics).collect()}
    assert got == {"r2": "Linear Regression", "rmse": "Other"}


def test_small_sample_takes_every_row(spark):
    df = _preds(spark, "m", [1, 2, 3], [1, 2, 3])
    assert sample_per_group(df, ["model"], n=500).count() == 3


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 1001])
def test_exact_median(spark, n):
    rnd = random.Random(n)
    values = [rnd.choice([rnd.gauss(0, 1), 0.5, 0.5, 1e9, -3.0]) for _ in range(n)]
    df = spark.createDataFrame([("g", v) for v in values] + [("h", 2.0)] * 50, "g string, v double")
    got = {r["g"]: r["median"] for r in quantiles.exact_median(df, ["g"], "v").collect()}
    s = sorted(values)
    expected = s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2
    assert got["g"] == pytest.approx(expected)
    assert got["h"] == 2.0


def test_exact_median_of_very_many_groups_and_of_null_ones(spark):
    df = spark.range(180_000).select((F.col("id") % 60_000).alias("g"), F.col("id").cast("double").alias("v"))
    medians = quantiles.exact_median(df, ["g"], "v")
    assert medians.where(F.col("median") == F.col("g") + 60_000).count() == medians.count() == 60_000
    odd = spark.createDataFrame([(None, 1.0), (None, 4.0), ("a", None), ("b", 3.0), ("b", None)], "g string, v double")
    rows = quantiles.exact_median(odd, ["g"], "v", extra={"n": F.count("*")}).collect()
    assert {r["g"]: (r["n"], r["median"]) for r in rows} == {None: (2, 2.5), "a": (1, None), "b": (2, 3.0)}
    assert quantiles.exact_median(odd.limit(0), ["g"], "v").count() == 0


def test_global_row_number_over_many_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v"))
        got = global_row_number(df, [F.col("v").asc()], "i").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted((r["v"], r["i"]) for r in got) == [(v, v) for v in range(1000)]


def test_index_categories_order_by_frequency_then_code_point(spark):
    # County names made up for the test, with a namesake across states and
    # a name that differs only by case and spacing.
    rows = [("S1", "b"), ("S1", "a"), ("S2", "a"), ("S2", "B"), ("S2", " a"), ("S1", "c"), ("S2", "c")]
    df = spark.createDataFrame(rows, "province_state string, admin2 string")
    got = {(r["column_name"], r["value"]): (r["frequency"], r["category_index"])
           for r in index_categories(df, ["province_state", "admin2"]).collect()}
    assert got[("admin2", "a")] == (2, 0) and got[("admin2", "c")] == (2, 1)
    assert got[("admin2", " a")][1] == 2 and got[("admin2", "B")][1] == 3 and got[("admin2", "b")][1] == 4
    assert got[("province_state", "S2")] == (4, 0) and got[("province_state", "S1")] == (3, 1)


def test_seeded_uniform_depends_on_seed_and_key_only(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("k"))
    a = df.select("k", seeded_uniform(1234, "k").alias("u")).collect()
    b = df.repartition(7).select("k", seeded_uniform(1234, "k").alias("u")).collect()
    assert sorted(a) == sorted(b)
    c = df.select("k", seeded_uniform(42, "k").alias("u")).collect()
    assert sorted(a) != sorted(c)
    assert all(0.0 <= r["u"] < 1.0 for r in a)


def test_text_to_integer_truncates_and_bad_text_is_null(spark):
    df = spark.createDataFrame([("12",), ("12.7",), ("abc",)], "n string")
    assert [r[0] for r in cast_columns(df, {"n": "int"}).collect()] == [12, 12, None]


def test_drop_missing_drops_null_and_nan_but_keeps_infinity(spark):
    from epiframe.operators.cleaning import drop_missing
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (float("inf"),)], "x double")
    assert sorted(r[0] for r in drop_missing(df, ["x"]).collect()) == [1.0, float("inf")]


def test_project_handles_published_names(spark):
    from epiframe.operators.cleaning import project, with_label
    df = spark.createDataFrame([("A", 3)], "`Country/Region` string, `1 week % increase` long")
    out = with_label(project(df, {"Country/Region": "country", "1 week % increase": "week_pct"}), "week_pct")
    assert out.columns == ["country", "week_pct", "label"] and out.first()["label"] == 3.0


def test_revision_order_matches_timestamp_then_record_id(spark):
    from epiframe.operators.counties import revision_order
    base = dt.datetime(2020, 3, 2, 12, 0, 0)
    rnd = random.Random(11)
    rows = [(base + dt.timedelta(microseconds=rnd.choice([0, 1, 2, 86_400_000_000])),
             rnd.choice([-(2 ** 63), -5, 0, 7, 2 ** 63 - 1, rnd.randint(-10 ** 12, 10 ** 12)]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "updated_at timestamp, record_id long")
    got = [(r["updated_at"], r["record_id"]) for r in df.orderBy(revision_order()).collect()]
    keys = [(r["updated_at"], r["record_id"]) for r in df.select("updated_at", "record_id").collect()]
    assert got == sorted(keys)


def test_indexer_orders_by_frequency_and_keeps_unseen_and_null(spark):
    from epiframe.operators.features import category_joiner
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "admin2 string")
    add_index = category_joiner(index_categories(train, ["admin2"]), ["admin2"])
    apply = spark.createDataFrame([("c",), ("a",), ("b",), ("z",), (None,)], "admin2 string")
    got = {r["admin2"]: r["admin2_index"] for r in add_index(apply).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0, "z": 3.0, None: 3.0}


def test_stacked_predictions_keep_copies_and_names(spark):
    one = spark.createDataFrame([(1.0,), (1.0,)], "prediction double")
    rows = diagnostics.union_predictions({"a": one, "b": one.limit(1)}).collect()
    assert sorted((r["model"], r["prediction"]) for r in rows) == [("a", 1.0), ("a", 1.0), ("b", 1.0)]


def test_standardize_uses_sample_deviation_and_zeroes_constant_columns(spark):
    from epiframe.operators.features import standardize_columns
    df = spark.createDataFrame([("s1", 1.0, 5.0), ("s2", 3.0, 5.0)], "province_state string, x double, y double")
    got = {r["province_state"]: r["scaled_features"] for r in standardize_columns(df, "province_state", ["x", "y"]).collect()}
    assert got["s1"] == pytest.approx([-0.70710678, 0.0])
    assert got["s2"] == pytest.approx([0.70710678, 0.0])


def test_text_longs_keep_all_digits(spark):
    df = spark.createDataFrame([("9007199254740993",), ("12.7",), ("abc",)], "n string")
    assert [r.n for r in cast_columns(df, {"n": "long"}).collect()] == [9007199254740993, 12, None]


def test_copies_are_drawn_independently(spark):
    df = spark.range(1000).selectExpr("'m' AS model", "id").unionAll(spark.range(1000).selectExpr("'m'", "id"))
    drawn = [r["count"] for r in sample_per_group(df, ["model"], n=1000).groupBy("id").count().collect()]
    assert sum(drawn) == 1000
    assert 400 < drawn.count(1) < 600
