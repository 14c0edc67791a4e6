"""The county feed through time: counts carried over gaps, counts as they were
known earlier, and growth rates.

An area's counts on a day are those of its valid row with the greatest
updated_at, then record_id. They are picked with ``max_by`` under one numeric
key, a hash aggregate that combines map-side, so an area with many updates a day
sends one row per task and day. Later steps see one row per area and day at most.

Counts that hold until an area reports again are never written out per area and
day: each report is turned into its change against the area's previous one, and
the changes are added up over time after they have been summed per place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import round_measure
from epiframe.operators.counties import revision_order, valid_rows

DELAYS = [0, 1, 3, 7, 14]
MICROS_PER_DAY = 86_400_000_000
RECENT_CHANGES = 14
OUT_OF_PROPORTION = 8
LONGEST_DEATH_DELAY = 28
FEWEST_PAIRS = 30


def day_counts(df: DataFrame, area: Sequence[str] = ("uid",), columns: Sequence[str] = ("confirmed",)) -> DataFrame:
    """Current counts per area and report date, from valid rows."""
    return (valid_rows(df).groupBy(*area, "report_date")
            .agg(*[F.max_by(c, revision_order()).alias(c) for c in columns]))


def place_totals(df: DataFrame, place: str, columns: Sequence[str] = ("confirmed", "deaths")) -> DataFrame:
    """Per place and day on which one of its areas reported: areas with counts so
    far, the sums of every area's last counts (``total_*``), and what they gained
    that day (``new_*``). An area is a (place, uid)."""
    history = Window.partitionBy(place, "uid").orderBy("report_date")
    counts = day_counts(df, [place, "uid"], columns)
    changes = counts.select(
        place, "report_date", F.when(F.row_number().over(history) == 1, 1).otherwise(0).alias("_joined"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(history), F.lit(0))).alias(c) for c in columns])
    days = changes.groupBy(place, "report_date").agg(
        F.sum("_joined").alias("_joined"), *[F.sum(c).alias(f"new_{c}") for c in columns])
    so_far = Window.partitionBy(place).orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(place, "report_date", F.sum("_joined").over(so_far).alias("areas"),
                       *[F.sum(f"new_{c}").over(so_far).alias(f"total_{c}") for c in columns],
                       *[f"new_{c}" for c in columns])


def state_epidemic_curve(df: DataFrame) -> DataFrame:
    """Per state and calendar day, from the state's first report to the table's
    last: areas and totals with gaps closed, new cases and deaths, and the mean of
    the new cases of seven days. Corrections can make new cases negative; the first
    day has none."""
    by_date = Window.partitionBy("province_state").orderBy("report_date")
    last_day = valid_rows(df).agg(F.max("report_date")).scalar()
    reports = place_totals(df, "province_state").select(
        "*", (F.row_number().over(by_date) == 1).alias("_first"),
        F.coalesce(F.date_sub(F.lead("report_date").over(by_date), 1), last_day).alias("_until"))
    days = reports.withColumn("_day", F.explode(F.sequence("report_date", "_until")))

    def gained(column: str) -> Column:
        return F.when(F.col("_day") > F.col("report_date"), 0).when(~F.col("_first"), F.col(column))

    week = Window.partitionBy("province_state").orderBy(F.unix_date("report_date")).rangeBetween(-6, 0)
    return (days.select("province_state", F.col("_day").alias("report_date"), "areas", "total_confirmed", "total_deaths",
                        gained("new_confirmed").alias("new_cases"), gained("new_deaths").alias("new_deaths"))
            .withColumn("avg_new_cases", F.avg("new_cases").over(week)))


def reconcile_country_totals(snapshots: DataFrame, df: DataFrame) -> DataFrame:
    """Per country and snapshot date: the published total beside the sum of the
    country's areas, each with its last counts up to that date.

    Every country of either table gets every snapshot date. The few snapshot dates
    are joined to the running totals as marks on each country's time line.
    """
    published = snapshots.select("country", "snapshot_date", F.col("confirmed").alias("snapshot_confirmed")).distinct()
    dates = snapshots.agg(F.collect_set("snapshot_date")).scalar()
    countries = snapshots.select("country").union(valid_rows(df).select("country_region")).distinct()
    marks = countries.select("country", F.explode(dates).alias("report_date"), F.lit(True).alias("_mark"))
    totals = place_totals(df, "country_region", ["confirmed"]).select(
        F.col("country_region").alias("country"), "report_date", F.lit(False).alias("_mark"), "areas", "total_confirmed")
    so_far = (Window.partitionBy("country").orderBy("report_date", "_mark")
              .rowsBetween(Window.unboundedPreceding, 0))
    feed = (totals.unionByName(marks, allowMissingColumns=True)
            .select("country", F.col("report_date").alias("snapshot_date"), "_mark",
                    F.coalesce(F.last("areas", ignorenulls=True).over(so_far), F.lit(0)).alias("feed_areas"),
                    F.last("total_confirmed", ignorenulls=True).over(so_far).alias("feed_confirmed"))
            .where("_mark"))
    difference = F.col("feed_confirmed") - F.col("snapshot_confirmed")
    share = F.when(F.col("snapshot_confirmed") != 0, difference / F.col("snapshot_confirmed") * 100)
    return (feed.join(published, ["country", "snapshot_date"], "left")
            .select("country", "snapshot_date", "snapshot_confirmed", "feed_areas", "feed_confirmed",
                    difference.alias("difference"), share.alias("difference_pct")))


def reporting_completeness(df: DataFrame, delays: Sequence[int] = DELAYS) -> DataFrame:
    """Per state, report date and delay in days: how many areas had reported and
    what their counts added up to by the end of that day (UTC), beside the final
    figures. All delays come from one pass over the feed."""
    order = revision_order()
    day_end = (F.unix_date("report_date") + 1).cast("long") * MICROS_PER_DAY
    known = [F.max_by("confirmed", F.when(F.unix_micros("loaded_at") < day_end + n * MICROS_PER_DAY, order)).alias(f"_{n}")
             for n in delays]
    areas = (valid_rows(df).groupBy("province_state", "uid", "report_date")
             .agg(F.max_by("confirmed", order).alias("_final"), *known))
    sums = areas.groupBy("province_state", "report_date").agg(
        F.count("_final").alias("final_areas"), F.sum("_final").alias("final_confirmed"),
        *[F.struct(F.lit(n).alias("delay_days"), F.count(f"_{n}").alias("known_areas"),
                   F.coalesce(F.sum(f"_{n}"), F.lit(0)).alias("known_confirmed")).alias(f"_{n}") for n in delays])
    return (sums.select("province_state", "report_date", "final_areas", "final_confirmed",
                        F.inline(F.array(*[f"_{n}" for n in delays])))
            .select("province_state", "report_date", "delay_days", "known_areas", "known_confirmed", "final_areas",
                    "final_confirmed",
                    F.when(F.col("final_confirmed") != 0, F.col("known_confirmed") / F.col("final_confirmed"))
                    .alias("completeness")))


def infection_trends(df: DataFrame) -> DataFrame:
    """Per area and month: the daily growth rate, which is the slope of a
    least-squares line through the logarithms of its counts, and the days in which
    counts double at that rate. Months with counts above 0 on one day only have no
    rate and no row."""
    cases = day_counts(df).where(F.col("confirmed") > 0)
    slope = F.regr_slope(F.log("confirmed"), F.dayofmonth("report_date"))
    rates = (cases.groupBy("uid", F.trunc("report_date", "month").alias("month"))
             .agg(F.count("*").alias("days"), (round_measure(slope, 6) + F.lit(0.0)).alias("growth_rate"))
             .where(F.col("days") >= 2))
    return rates.withColumn("doubling_days", F.when(F.col("growth_rate") > 0, F.log(F.lit(2.0)) / F.col("growth_rate")))


def daily_case_history(df: DataFrame) -> DataFrame:
    """Per area and calendar day, from its first to its last report: counts that
    never fall, and what they gained since the day before.

    A downward correction applies to all earlier days too. A day without a report
    takes the value on the straight line between its neighbours, rounded down.
    """
    by_date = Window.partitionBy("uid").orderBy("report_date")
    # Running minimum from the last day backwards: one pass, where a frame that
    # ends with the partition would be computed again for every row.
    from_here_on = Window.partitionBy("uid").orderBy(F.desc("report_date")).rowsBetween(Window.unboundedPreceding, 0)
    counts = ["confirmed", "deaths"]
    corrected = day_counts(df, columns=counts).select(
        "uid", "report_date", *[F.min(c).over(from_here_on).alias(c) for c in counts])
    spans = corrected.select(
        "*", F.coalesce(F.datediff(F.lead("report_date").over(by_date), "report_date"), F.lit(1)).alias("_span"),
        *[(F.lead(c).over(by_date) - F.col(c)).alias(f"_{c}_rise") for c in counts])
    days = spans.withColumn("_day", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)))
    filled = days.select(
        "uid", F.date_add("report_date", F.col("_day")).alias("report_date"), (F.col("_day") == 0).alias("reported"),
        *[(F.col(c) + F.coalesce(F.expr(f"_{c}_rise * _day DIV _span"), F.lit(0))).alias(c) for c in counts])
    return filled.select("uid", "report_date", *counts,
                         (F.col("confirmed") - F.lag("confirmed").over(by_date)).alias("new_cases"),
                         (F.col("deaths") - F.lag("deaths").over(by_date)).alias("new_deaths"), "reported")


def _middle(values: Column) -> Column:
    """Median of an array of RECENT_CHANGES numbers; NULL for half as many or fewer."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit(RECENT_CHANGES // 2 - 1)) + F.get(ordered, F.lit(RECENT_CHANGES // 2))) / F.lit(2.0)


def reporting_anomalies(df: DataFrame) -> DataFrame:
    """Days on which an area's new cases are out of proportion to its recent days.

    A day's change is compared with the median of the area's 14 changes before it,
    in units of their median distance from that median, which is at least 1. Only
    earlier days count, so a listed day stays listed as reports arrive.
    """
    by_date = Window.partitionBy("uid").orderBy("report_date")
    day_before = F.lag("report_date").over(by_date) == F.date_sub("report_date", 1)
    changes = (day_counts(df)
               .withColumn("change", F.when(day_before, F.col("confirmed") - F.lag("confirmed").over(by_date)))
               .where(F.col("change").isNotNull()))
    recent = F.collect_list("change").over(by_date.rowsBetween(-RECENT_CHANGES, -1))
    judged = (changes.withColumn("_recent", recent).where(F.size("_recent") == RECENT_CHANGES)
              .withColumn("usual_change", _middle(F.col("_recent")))
              .withColumn("spread", _middle(F.transform("_recent", lambda x: F.abs(x - F.col("usual_change"))))))
    return (judged.where(F.abs(F.col("change") - F.col("usual_change"))
                         > OUT_OF_PROPORTION * F.greatest("spread", F.lit(1.0)))
            .select("uid", "report_date", "confirmed", "change", "usual_change", "spread"))


def death_delay(df: DataFrame) -> DataFrame:
    """Per area: the days by which deaths trail cases, and the fatality rate over
    counts that far apart, beside the rate of same-day counts.

    The delay is the one of 0 to 28 days at which deaths correlate best with the
    cases of that many days earlier. Pairs are formed within an area's own days, so
    they need no join and no second shuffle. Areas in which no delay has 30 pairs
    with differing cases and deaths have no row.
    """
    lately = Window.partitionBy("uid").orderBy(F.unix_date("report_date")).rangeBetween(-LONGEST_DEATH_DELAY, 0)
    days = day_counts(df, columns=["confirmed", "deaths"])
    earlier = F.collect_list(F.struct(F.col("report_date").alias("_then"), F.col("confirmed").alias("_cases"))).over(lately)
    pairs = (days.withColumn("_earlier", earlier).select("uid", "report_date", "deaths", F.inline("_earlier"))
             .withColumn("delay_days", F.datediff("report_date", "_then")))
    # Not F.corr: it divides by zero, which ANSI mode forbids, for every group of equal counts, even inside a condition.
    correlation = F.try_divide(F.covar_pop("deaths", "_cases"), F.sqrt(F.var_pop("deaths") * F.var_pop("_cases")))
    differ = (F.min("deaths") < F.max("deaths")) & (F.min("_cases") < F.max("_cases"))
    delays = pairs.groupBy("uid", "delay_days").agg(
        F.when((F.count("*") >= FEWEST_PAIRS) & differ, round_measure(correlation, 6)).alias("correlation"),
        (F.try_divide(F.sum("deaths"), F.sum("_cases")) * 100).alias("fatality_rate"))
    best = F.min(F.when(F.col("correlation").isNotNull(), F.struct(
        (-F.col("correlation")).alias("_order"), "delay_days", "correlation", "fatality_rate")))
    return (delays.groupBy("uid").agg(best.alias("_best"),
                                      F.max(F.when(F.col("delay_days") == 0, F.col("fatality_rate"))).alias("plain_rate"))
            .where(F.col("_best").isNotNull())
            .select("uid", "_best.delay_days", "_best.correlation", "_best.fatality_rate", "plain_rate"))
