"""Operators over the raw county feed.

The feed repeats records (exact copies share a record_id), revises counts
(a later row for the same uid and report_date), and carries one hot area
with about a tenth of all rows. Operators therefore reduce with aggregates,
which combine map-side before the shuffle, and only then use windows, whose
groups are then bounded by areas and days rather than rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import fatality_rate, round_measure
from epiframe.operators.cleaning import cast_columns, drop_missing, keep_non_negative
from epiframe.operators.ranking import top_k

PLACE = ["admin2", "province_state", "country_region"]
AREA_DAY = ["uid", "report_date"]


def _missing(c: str) -> Column:
    """NULL, or NaN for a floating-point column."""
    return F.col(c).isNull() | F.isnan(F.col(c))


# Cleaning profiles ---------------------------------------------------------

MEASURES = ["confirmed", "deaths", "lat", "lon"]


def clean_for_comparison(df: DataFrame) -> DataFrame:
    """Rows with place and counts present and confirmed >= 0; no casts.

    Deaths are not checked for sign and coordinates are not checked.
    """
    return keep_non_negative(drop_missing(df, PLACE + ["confirmed", "deaths"]), "confirmed")


def clean_for_state_model(df: DataFrame) -> DataFrame:
    """Counts and coordinates as doubles; drop rows where any is NULL or NaN.

    Casting comes first, so a value that fails to convert is dropped too.
    NULL states and counties, negative counts and infinities stay.
    """
    cast = cast_columns(df, {c: "double" for c in MEASURES})
    return (drop_missing(cast, MEASURES)
            .select("record_id", "province_state", "admin2", "report_date", *MEASURES))


def clean_for_county_model(df: DataFrame) -> DataFrame:
    """Drop rows missing state, county, coordinates or counts (NaN counts as
    missing); return the numbers as doubles. Negative counts stay."""
    cast = cast_columns(df, {c: "double" for c in MEASURES})
    return (drop_missing(cast, ["province_state", "admin2", *MEASURES])
            .select("record_id", "province_state", "admin2", "report_date", *MEASURES))


CLEANING_PROFILES = {
    "compare": clean_for_comparison,
    "state": clean_for_state_model,
    "county": clean_for_county_model,
}


def clean_counties(df: DataFrame, profile: str) -> DataFrame:
    """Apply one of the cleaning profiles: ``compare``, ``state`` or ``county``."""
    return CLEANING_PROFILES[profile](df)


# Valid rows and the latest value per area and day -------------------------

def is_valid(prefix: str = "") -> Column:
    """Counts present, confirmed >= 0, and county, state and country present."""
    cond = F.col(f"{prefix}confirmed").isNotNull() & F.col(f"{prefix}deaths").isNotNull()
    cond = cond & (F.col(f"{prefix}confirmed") >= 0)
    for c in PLACE:
        cond = cond & F.col(f"{prefix}{c}").isNotNull()
    return cond


def valid_rows(df: DataFrame) -> DataFrame:
    return df.where(is_valid())


LATEST_COLUMNS = ["record_id", "admin2", "province_state", "country_region",
                  "confirmed", "deaths", "updated_at"]


def latest_per_area_day(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (uid, report_date): the row with the greatest updated_at,
    then the greatest record_id. Input rows should already be filtered.

    ``max(struct(updated_at, record_id, ...))`` is one aggregate with a
    map-side partial step (sort-based, as the buffer holds text), so an area
    with many updates per day reaches the shuffle as one row per task.
    """
    cols = columns or LATEST_COLUMNS
    rest = [c for c in cols if c not in ("updated_at", "record_id")]
    best = F.max(F.struct("updated_at", "record_id", *rest)).alias("_best")
    return (df.groupBy(*AREA_DAY).agg(best)
            .select(*AREA_DAY, *[F.col(f"_best.{c}").alias(c) for c in cols]))


def revision_order() -> Column:
    """(updated_at, record_id) as one DECIMAL(38,0) that orders the same way.

    ``unix_micros(updated_at) * 10^20 + (record_id + 2^63)``: the record part
    lies in [0, 2^64), below 10^20, so it never reaches the time digits, and
    the total stays far below 10^38. Unlike a struct, a decimal buffer keeps
    ``max`` a hash aggregate.
    """
    shift = F.expr("CAST(100000000000000000000 AS DECIMAL(38, 0))")
    offset = F.expr("CAST(9223372036854775808 AS DECIMAL(38, 0))")
    return (F.unix_micros("updated_at").cast("decimal(38,0)") * shift
            + (F.col("record_id").cast("decimal(38,0)") + offset))


def current_values(df: DataFrame) -> DataFrame:
    """Latest valid row of every (uid, report_date)."""
    return latest_per_area_day(valid_rows(df))


# Reports over the current values ------------------------------------------

def county_weekly_change(df: DataFrame) -> DataFrame:
    """Per area and report date: confirmed against the value seven days
    earlier, from the latest valid row of each day."""
    cur = (valid_rows(df).groupBy(*AREA_DAY).agg(F.max_by("confirmed", revision_order()).alias("confirmed")))
    week_before = (Window.partitionBy("uid").orderBy(F.unix_date("report_date"))
                   .rangeBetween(-7, -7))
    last = F.first("confirmed").over(week_before)
    out = cur.select("uid", "report_date", "confirmed", last.alias("confirmed_last_week"))
    change = F.col("confirmed") - F.col("confirmed_last_week")
    pct = F.when(F.col("confirmed_last_week") != 0,
                 change.cast("double") / F.col("confirmed_last_week").cast("double") * F.lit(100.0))
    return out.select("uid", "report_date", "confirmed", "confirmed_last_week",
                      change.alias("week_change"), pct.alias("week_pct_increase"))


def state_daily_summary(df: DataFrame) -> DataFrame:
    """Per state and report date over each area's latest valid value: area
    count, totals and the unweighted mean fatality rate (2 places)."""
    cur = current_values(df)
    return (cur.groupBy("province_state", "report_date")
            .agg(F.count(F.lit(1)).alias("areas"),
                 F.sum("confirmed").alias("total_confirmed"),
                 F.sum("deaths").alias("total_deaths"),
                 round_measure(F.avg(fatality_rate())).alias("avg_fatality_rate")))


def top_counties_per_state(df: DataFrame, k: int = 5) -> DataFrame:
    """Per state, the ``k`` areas with the highest peak valid confirmed count.

    The area's admin2 is that of its peak row; among equal peaks, the latest
    updated_at and then the greatest record_id win. Ties in the ranking go to
    the smaller uid.
    """
    peaks = (valid_rows(df).groupBy("province_state", "uid")
             .agg(F.max(F.struct("confirmed", "updated_at", "record_id", "admin2")).alias("_p"))
             .select("province_state", "uid", F.col("_p.admin2").alias("admin2"),
                     F.col("_p.confirmed").alias("peak_confirmed")))
    ranked = top_k(peaks, ["province_state"],
                   [F.col("peak_confirmed").desc(), F.col("uid").asc()], k)
    return ranked.select("province_state", "rank", "uid", "admin2", "peak_confirmed")


# Feed quality --------------------------------------------------------------

def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record_id with ``copies`` = how often it was delivered.

    Rows sharing a record_id are identical, so grouping on all columns is
    grouping on record_id, and it stays a hash aggregate.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def _days_since_epoch_micros(days: Column) -> Column:
    return days.cast("long") * F.lit(86_400_000_000)


def feed_quality_summary(df: DataFrame) -> DataFrame:
    """Per state: records, copies and counts of records that are invalid,
    badly located, late or superseded by a later revision.

    Superseded counts come from per-(uid, day, state) aggregates: a group's
    records are all superseded except the one holding the day's greatest
    (updated_at, record_id), so no window ever spans an area's raw rows.
    """
    rec = distinct_records(df.select("record_id", "uid", "admin2", "province_state", "country_region", "lat", "lon",
                                     "report_date", "confirmed", "deaths", "updated_at", "loaded_at"))
    late = (F.unix_micros("loaded_at")
            >= _days_since_epoch_micros(F.unix_date("report_date") + F.lit(2)))
    bad_coords = (_missing("lat") | _missing("lon")
                  | ((F.col("lat") == 0.0) & (F.col("lon") == 0.0)))
    flags = {
        "missing_confirmed": F.col("confirmed").isNull(),
        "negative_confirmed": F.col("confirmed") < 0,
        "missing_deaths": F.col("deaths").isNull(),
        "missing_place": (F.col("admin2").isNull() | F.col("province_state").isNull()
                          | F.col("country_region").isNull()),
        "bad_coords": bad_coords,
        "late": late,
    }
    per_group = (rec.groupBy("uid", "report_date", "province_state")
                 .agg(F.count(F.lit(1)).alias("records"),
                      F.sum("copies").alias("rows"),
                      F.max(revision_order()).alias("_top"),
                      *[F.count(F.when(cond, True)).alias(name) for name, cond in flags.items()]))
    day_top = F.max("_top").over(Window.partitionBy("uid", "report_date"))
    per_group = per_group.withColumn(
        "superseded",
        F.col("records") - F.when(F.col("_top") == day_top, F.lit(1)).otherwise(F.lit(0)))
    names = list(flags) + ["superseded"]
    return (per_group.groupBy("province_state")
            .agg(F.sum("records").alias("records"),
                 (F.sum("rows") - F.sum("records")).alias("copies"),
                 *[F.sum(n).cast("long").alias(n) for n in names]))


def approx_state_area_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: exact row count and a HyperLogLog++ estimate of distinct uids."""
    return (df.groupBy("province_state")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("uid", rsd).alias("approx_areas")))


# State features ------------------------------------------------------------

STATE_FEATURES = ["avg_latitude", "avg_longitude", "avg_confirmed", "total_confirmed",
                  "avg_deaths", "total_deaths"]


def state_features(df: DataFrame) -> DataFrame:
    """Per state (NULL a group) over state-model cleaned rows: row count, mean
    and total confirmed and deaths, and mean coordinates. Every row counts,
    copies and revisions included, so totals add cumulative values."""
    clean = clean_for_state_model(df)
    return (clean.groupBy("province_state")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("confirmed").alias("avg_confirmed"),
                 F.sum("confirmed").alias("total_confirmed"),
                 F.avg("deaths").alias("avg_deaths"),
                 F.sum("deaths").alias("total_deaths"),
                 F.avg("lat").alias("avg_latitude"),
                 F.avg("lon").alias("avg_longitude")))
