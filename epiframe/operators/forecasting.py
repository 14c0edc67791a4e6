"""Forecasts of an area's confirmed cases a week ahead.

One linear model for all areas predicts the gain of the coming week from what was
known at its start: the gains of the two weeks before, and the last one's share of
all cases times itself, by which growth slows down as cases pile up. It learns from
targets up to a cut-off date and is tested on later ones. Every input of a
forecast is at least a week older than its target, so nothing that happens after
the cut-off and in the last week before the target can change it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.counties import valid_rows
from epiframe.operators.features import assembler
from epiframe.operators.histories import day_counts
from epiframe.operators.models import evaluate, fit_linear, training_frame

HORIZON = 7
WEEKS = 2
FEATURES = ["gain_1", "gain_2", "slowing"]
TRAIN_SHARE = 0.8


def weekly_gains(counts: DataFrame, weeks: int = WEEKS, horizon: int = HORIZON) -> DataFrame:
    """Per area and day with a count: target_date a week later, its count ``actual``
    if there is one, the gain of each of the last ``weeks`` weeks, and ``slowing``,
    the last gain squared over the count.

    Where an area did not report exactly a week before, the gain since its last
    report of the week before that is scaled to seven days; without any, it is 0.
    """
    days = Window.partitionBy("uid").orderBy(F.unix_date("report_date"))

    def before(column: str, week: int) -> Column:
        if week == 0:
            return F.col(column)
        return F.last(column).over(days.rangeBetween(-horizon * (week + 1) + 1, -horizon * week))

    gains = []
    for week in range(weeks):
        passed = F.datediff(before("report_date", week), before("report_date", week + 1))
        gain = (before("confirmed", week) - before("confirmed", week + 1)) * float(horizon) / passed
        gains.append(F.coalesce(gain, F.lit(0.0)).alias(f"gain_{week + 1}"))
    ahead = F.first("confirmed").over(days.rangeBetween(horizon, horizon))
    return counts.select("uid", F.date_add("report_date", horizon).alias("target_date"), "confirmed",
                         ahead.alias("actual"), *gains).withColumn(
        "slowing", F.col("gain_1") ** 2 / F.greatest("confirmed", F.lit(1)))


@dataclass
class Forecast:
    """Forecasts after ``cutoff`` and their RMSE and R-squared on the targets that
    have a count, beside the RMSE of forecasting no change."""

    predictions: DataFrame
    cutoff: dt.date
    rmse: float | None
    r2: float | None
    no_change_rmse: float | None


def forecast_county_cases(df: DataFrame, train_share: float = TRAIN_SHARE) -> Forecast:
    """Fit on targets of the first ``train_share`` of the feed's days and forecast the
    rest. A feed too short to learn from gets forecasts of no change."""
    span = valid_rows(df).agg(F.min("report_date").alias("first"), F.max("report_date").alias("last")).first()
    first = span["first"] or dt.date(1970, 1, 1)
    cutoff = first + dt.timedelta(days=int(train_share * ((span["last"] or first) - first).days))
    rows = weekly_gains(day_counts(df))
    features = assembler(FEATURES)
    train = (rows.where((F.col("target_date") <= F.lit(cutoff)) & F.col("actual").isNotNull())
             .withColumn("label", (F.col("actual") - F.col("confirmed")).cast("double")))
    train = training_frame(features.transform(train), "uid")
    try:
        model = fit_linear(train, reg=0.0) if train.take(1) else None
    finally:
        train.unpersist()
    tests = features.transform(rows.where(F.col("target_date") > F.lit(cutoff)))
    gained = model.transform(tests) if model else tests.withColumn("prediction", F.lit(0.0))
    predictions = gained.select("uid", "target_date", "confirmed", "actual",
                                (F.col("confirmed") + F.col("prediction")).alias("prediction"))
    known = predictions.where(F.col("actual").isNotNull())
    scores = evaluate(known, "actual", "prediction")
    return Forecast(predictions, cutoff, scores["rmse"], scores["r2"], evaluate(known, "actual", "confirmed")["rmse"])
