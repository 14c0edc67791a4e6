"""Diagnostics of model predictions: errors, metrics, residual summaries,
histograms, rankings and integrity checks.

Inputs have the ``model_predictions`` columns (model, record_id, actual,
prediction, ...). Every row counts, exact copies included, unless stated.
Per-model aggregates are single aggregates with a map-side partial step.
Per-model tables joined back to the rows (residual ranges) are broadcast
after a row-count check, because each model holds about a third of the
rows and a shuffle join on the model name would give each one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import absolute_error, format_fixed, residual
from epiframe.operators.quantiles import exact_median
from epiframe.operators.ranking import top_k
from epiframe.operators.sizing import bounded_broadcast

# The three models of the comparison job, in the order reports list them.
MODEL_ORDER = ["Linear Regression", "Random Forest", "Cross Validation"]


def model_position(model: Column | str = "model") -> Column:
    """Report position of a model: the three known models first, in order."""
    m = F.col(model) if isinstance(model, str) else model
    pos = F.lit(len(MODEL_ORDER))
    for i, name in reversed(list(enumerate(MODEL_ORDER))):
        pos = F.when(m == F.lit(name), F.lit(i)).otherwise(pos)
    return pos


def tag_model(df: DataFrame, name: str) -> DataFrame:
    """Add the model name as a constant column."""
    return df.withColumn("model", F.lit(name))


def union_predictions(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack tagged predictions of several models, keeping duplicates."""
    out = None
    for name, df in frames.items():
        tagged = tag_model(df, name)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def prediction_errors(df: DataFrame) -> DataFrame:
    """Per row: signed residual (prediction - actual) and absolute error."""
    return df.select("model", "record_id", "actual", "prediction",
                     residual().alias("residual"), absolute_error().alias("abs_error"))


def regression_metrics(df: DataFrame, group_cols=("model",), label: str = "actual",
                       prediction: str = "prediction", rows_col: str = "rows") -> DataFrame:
    """Per group: rows, RMSE and R-squared = 1 - SSE/SST (NULL when SST = 0).

    SST is ``rows * var_pop(label)``; Spark's variance aggregate is a stable
    one-pass update, so no second pass over the rows is needed.
    """
    err = F.col(prediction) - F.col(label)
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    sst = F.var_pop(F.col(label)) * n
    r2 = F.when(sst > 0, F.lit(1.0) - sse / sst)
    return (df.groupBy(*group_cols)
            .agg(n.alias(rows_col), r2.alias("r2"), F.sqrt(F.avg(err * err)).alias("rmse")))


def model_metrics(df: DataFrame) -> DataFrame:
    """Per model: rows, R-squared and RMSE over all its prediction rows."""
    return regression_metrics(df).select("model", "rows", "r2", "rmse")


def best_models(metrics: DataFrame) -> DataFrame:
    """The model with the highest R-squared and the one with the lowest RMSE.

    Models with a NULL metric are skipped for it; ties go to the earlier
    model in report order, then by name.
    """
    pos = model_position()
    best_r2 = (metrics.where(F.col("r2").isNotNull())
               .agg(F.min(F.struct((-F.col("r2")).alias("k"), pos.alias("p"), F.col("model"),
                                   F.col("r2").alias("v"))).alias("b"))
               .select(F.lit("r2").alias("metric"), "b.model", F.col("b.v").alias("value")))
    best_rmse = (metrics.where(F.col("rmse").isNotNull())
                 .agg(F.min(F.struct(F.col("rmse").alias("k"), pos.alias("p"), F.col("model"),
                                     F.col("rmse").alias("v"))).alias("b"))
                 .select(F.lit("rmse").alias("metric"), "b.model", F.col("b.v").alias("value")))
    return best_r2.unionByName(best_rmse).where(F.col("model").isNotNull())


def _summary_with_range(df: DataFrame) -> DataFrame:
    """Per model: rows, mean, exact median, min and max of the residual."""
    res = df.select("model", residual().alias("residual"))
    extra = {"rows": F.count(F.lit(1)), "mean_residual": F.avg("residual"),
             "_min": F.min("residual"), "_max": F.max("residual")}
    return exact_median(res, ["model"], "residual", "median_residual", extra=extra)


def residual_summary(df: DataFrame) -> DataFrame:
    """Per model: rows, mean and exact median of the residual."""
    return _summary_with_range(df).select("model", "rows", "mean_residual", "median_residual")


def approx_residual_median(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per model: rows and an approximate median residual from a mergeable
    quantile sketch (rank error about rows / accuracy)."""
    return (df.select("model", residual().alias("r")).groupBy("model")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("r", 0.5, accuracy).alias("approx_median_residual")))


def residual_histogram(df: DataFrame, bins: int = 30, ranges: DataFrame | None = None) -> DataFrame:
    """Per model: ``bins`` equal-width density bins over its own residual range.

    Bin of x = floor(bins * (x - lo) / (hi - lo)) + 1, the maximum in the last
    bin; a constant residual spans value -/+ 0.5. All bins are returned,
    empty ones with count 0. ``ranges`` (model, rows, _min, _max), when
    given, saves the pass that finds each model's range.
    """
    res = df.select("model", residual().alias("r"))
    if ranges is None:
        ranges = res.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), F.min("r").alias("_min"),
                                          F.max("r").alias("_max"))
    rng = (ranges.select("model", "rows", "_min", "_max")
           .withColumn("lo", F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")))
           .withColumn("hi", F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")))
           .drop("_min", "_max"))
    b = F.least(F.floor(F.lit(float(bins)) * (F.col("r") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1,
                F.lit(bins)).cast("int")
    rng = bounded_broadcast(rng)
    counts = (res.join(rng.select("model", "lo", "hi"), "model")
              .groupBy("model", b.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = (rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .withColumn("width", width))
    return (grid.join(counts, ["model", "bin"], "left")
            .select("model", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_start"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width") + F.col("width")).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).alias("count"),
                    (F.coalesce(F.col("count"), F.lit(0)) / (F.col("rows") * F.col("width"))).alias("density")))


def error_distribution(df: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram chart data: residual density bins with the model's mean and
    exact median residual on every row."""
    summary = _summary_with_range(df)
    hist = residual_histogram(df, bins, ranges=summary)
    return (hist.join(summary.select("model", "mean_residual", "median_residual"), "model")
            .select("model", "bin", "bin_start", "count", "density", "mean_residual", "median_residual"))


def identity_line_extent(df: DataFrame) -> DataFrame:
    """Per model: the largest actual or predicted value (end of the ideal line)."""
    return (df.groupBy("model")
            .agg(F.greatest(F.max("actual"), F.max("prediction")).alias("line_end")))


def largest_errors(df: DataFrame, k: int = 10) -> DataFrame:
    """Per model: the ``k`` rows with the largest absolute error, ties by
    record_id (NULL last); an exact copy can take two places."""
    err = df.select("model", "record_id", "actual", "prediction", absolute_error().alias("abs_error"))
    order = [F.col("abs_error").desc(), F.col("record_id").asc_nulls_last(),
             F.col("actual").asc(), F.col("prediction").asc()]
    return (top_k(err, ["model"], order, k)
            .select("model", "rank", "record_id", "actual", "prediction", "abs_error"))


def preview_predictions(df: DataFrame, n: int = 10) -> DataFrame:
    """Per model: the ``n`` distinct rows with the smallest record ids."""
    rows = df.where(F.col("record_id").isNotNull()).select("model", "record_id", "actual", "prediction")
    order = [F.col("record_id").asc(), F.col("actual").asc(), F.col("prediction").asc()]
    # Copies share a dense rank, so each task already drops all but its n first rows.
    first = rows.withColumn("_place", F.dense_rank().over(Window.partitionBy("model").orderBy(*order))).where(F.col("_place") <= n)
    return (first.drop("_place").distinct().transform(top_k, ["model"], order, n, "row_no")
            .select("model", "row_no", "record_id", "actual", "prediction"))


def model_report_lines(metrics: DataFrame) -> DataFrame:
    """Report lines: per model its name, R2 and RMSE to 6 places, in report
    order, then the best model by each metric. Columns line_no, line."""
    pos = model_position()
    per_model = metrics.select(
        pos.alias("p"), F.col("model"),
        F.array(F.concat(F.lit("Model: "), F.col("model")),
                F.concat(F.lit("R2: "), format_fixed("r2", 6)),
                F.concat(F.lit("RMSE: "), format_fixed("rmse", 6))).alias("lines"))
    r2_best = F.min(F.when(F.col("r2").isNotNull(), F.struct((-F.col("r2")).alias("k"), pos.alias("p"),
                                                             F.col("model"))))
    rmse_best = F.min(F.when(F.col("rmse").isNotNull(), F.struct(F.col("rmse").alias("k"), pos.alias("p"),
                                                                 F.col("model"))))
    tail = metrics.agg(r2_best.alias("r2b"), rmse_best.alias("rmseb")).select(
        F.lit(1 << 30).alias("p"), F.lit("").alias("model"),
        F.array(F.concat(F.lit("Best R2: "), F.coalesce(F.col("r2b.model"), F.lit("NULL"))),
                F.concat(F.lit("Best RMSE: "), F.coalesce(F.col("rmseb.model"), F.lit("NULL")))).alias("lines"))
    blocks = per_model.unionByName(tail)
    lines = blocks.select("p", "model", F.posexplode("lines").alias("i", "line"))
    # A handful of lines per model: numbering them in one window is cheap.
    w = Window.orderBy("p", "model", "i")
    return lines.select(F.row_number().over(w).alias("line_no"), "line")


def scatter_sample(sample: DataFrame) -> DataFrame:
    """Scatter chart data: the sampled rows with R-squared, RMSE and the
    identity-line end computed over each model's sample alone."""
    w = Window.partitionBy("model")
    err = F.col("prediction") - F.col("actual")
    n = F.count(F.lit(1)).over(w)
    sse = F.sum(err * err).over(w)
    sst = F.var_pop("actual").over(w) * n
    return sample.select(
        "model", "record_id", "actual", "prediction",
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("sample_r2"),
        F.sqrt(sse / n).alias("sample_rmse"),
        F.greatest(F.max("actual").over(w), F.max("prediction").over(w)).alias("line_end"))


def predicted_hotspots(preds: DataFrame, records: DataFrame, k: int = 10) -> DataFrame:
    """Per model: the ``k`` (state, county) pairs with the highest mean
    prediction, taking the place of each prediction from its county record.

    County records are reduced to one row per record_id first, so the join
    is one-to-one on the record side; predictions without a key skip it.
    """
    places = records.select("record_id", "province_state", "admin2").distinct()
    joined = preds.where(F.col("record_id").isNotNull()).select("model", "record_id", "prediction") \
        .join(places, "record_id")
    means = (joined.groupBy("model", "province_state", "admin2")
             .agg(F.count(F.lit(1)).alias("rows"), F.avg("prediction").alias("avg_predicted_confirmed")))
    order = [F.col("avg_predicted_confirmed").desc(), F.col("province_state").asc_nulls_last(),
             F.col("admin2").asc_nulls_last()]
    return (top_k(means, ["model"], order, k)
            .select("model", "rank", "province_state", "admin2", "rows", "avg_predicted_confirmed"))


def prediction_integrity_check(preds: DataFrame, records: DataFrame) -> DataFrame:
    """Per model: rows, copies, rows without a key, rows whose key is not a
    county record, and rows whose actual differs from the record's confirmed.

    Identical prediction rows are grouped first (a partial aggregate), and
    only keyed rows take part in the join, so NULL keys never pile up in
    one join task.
    """
    cols = ["model", "record_id", "actual", "prediction", "part_file", "written_at"]
    grouped = preds.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    labels = records.groupBy("record_id").agg(F.first("confirmed").alias("_confirmed"),
                                              F.lit(True).alias("_known"))
    keyed = grouped.where(F.col("record_id").isNotNull()).join(labels, "record_id", "left")
    unkeyed = (grouped.where(F.col("record_id").isNull())
               .withColumn("_confirmed", F.lit(None).cast("long"))
               .withColumn("_known", F.lit(None).cast("boolean")))
    allrows = keyed.unionByName(unkeyed)
    n = F.col("_n")
    mismatch = F.col("_known") & (F.col("_confirmed").isNull()
                                  | (F.col("actual") != F.col("_confirmed").cast("double")))
    return (allrows.groupBy("model")
            .agg(F.sum(n).alias("rows"),
                 F.sum(n - 1).alias("copies"),
                 F.sum(F.when(F.col("record_id").isNull(), n).otherwise(0)).alias("without_key"),
                 F.sum(F.when(F.col("record_id").isNotNull() & F.col("_known").isNull(), n)
                       .otherwise(0)).alias("unknown_key"),
                 F.sum(F.when(mismatch, n).otherwise(0)).alias("actual_mismatch")))


def paired_model_test(df: DataFrame, z: float = 1.96) -> DataFrame:
    """Per pair of models: which one is closer on the records both have scored, and
    whether the mean difference of their squared errors lies more than ``z`` standard
    errors from 0.

    A model's error on a record is the mean over its rows for it. Each record
    gathers one error a model and pairs them there, so predictions are shuffled once
    and never joined to themselves. Rows without a record_id take no part.
    """
    error = (F.col("prediction") - F.col("actual")) ** 2
    # The mean of equal values can be off by a rounding; copies must not break ties.
    mean = F.when(F.min(error) == F.max(error), F.min(error)).otherwise(F.avg(error))
    errors = (df.where(F.col("record_id").isNotNull()).groupBy("record_id", "model").agg(mean.alias("error"))
              .groupBy("record_id").agg(F.array_sort(F.collect_list(F.struct("model", "error"))).alias("scored")))
    pairs = errors.select("scored", F.posexplode("scored").alias("at", "a")).select(
        "a", F.explode(F.slice("scored", F.col("at") + 2, F.size("scored"))).alias("b"))
    apart = F.col("a.error") - F.col("b.error")
    found = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count("*").alias("common_records"), F.count_if(apart < 0).alias("a_closer"), F.count_if(apart > 0).alias("b_closer"),
        F.avg(apart).alias("mean_difference"), (F.stddev_samp(apart) / F.sqrt(F.count("*"))).alias("standard_error"))
    bound = F.col("standard_error") * z
    return found.withColumn("better", F.when(F.col("mean_difference") < -bound, F.col("model_a"))
                            .when(F.col("mean_difference") > bound, F.col("model_b")))
