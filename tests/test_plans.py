"""Physical-plan properties and stability of results under other layouts."""

import pytest

from epiframe.plans import country, county, predictions
from tests.oracle import values_close, row_sort_key

JOBS = [
    country.region_summary, country.most_confirmed, country.top_regions_by_weekly_change,
    country.snapshot_consistency_check,
    county.state_features, county.county_weekly_change, county.top_counties_per_state,
    county.state_daily_summary, county.feed_quality_summary, county.train_test_split,
    predictions.model_metrics, predictions.largest_errors, predictions.sample_per_model,
    predictions.predicted_hotspots, predictions.prediction_integrity_check,
    predictions.residual_histogram,
]
IDS = [j.__name__ for j in JOBS]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=IDS)
def test_plans_stay_in_the_jvm(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("job", [predictions.largest_errors, predictions.sample_per_model,
                                 county.top_counties_per_state], ids=lambda j: j.__name__)
def test_top_k_is_limited_before_the_shuffle(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys)
    tree = plan.split("\n\n")[0]
    lines = [ln.strip(" +-:") for ln in tree.splitlines()]
    final = next(i for i, ln in enumerate(lines) if ln.startswith("WindowGroupLimit"))
    exchange = next(i for i in range(final, len(lines)) if lines[i].startswith("Exchange"))
    below = []
    for ln in lines[exchange + 1:]:
        if ln.startswith("Exchange"):
            break
        below.append(ln)
    assert any(ln.startswith("WindowGroupLimit") for ln in below)


def test_cleaning_filters_reach_the_scan(spark, sf001, capsys):
    plan = _plan(county.clean_counties_compare(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(admin2)" in plan or "GreaterThanOrEqual(confirmed,0)" in plan
    plan = _plan(county.state_features(spark, sf001), capsys)
    assert "ReadSchema: struct<province_state:string,lat:double,lon:double,confirmed:bigint,deaths:bigint>" in plan


@pytest.mark.parametrize("job", JOBS, ids=IDS)
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    def rows():
        return sorted((tuple(r) for r in job(spark, sf001).collect()), key=row_sort_key)
    before = rows()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        after = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(before) == len(after)
    for a, b in zip(before, after):
        assert values_close(a, b), f"{a} != {b}"
