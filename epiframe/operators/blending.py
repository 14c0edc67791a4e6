"""A blend of several models' predictions with the lowest error.

With weights that add up to 1, the blend's error on a record is the weighted
sum of the models' errors. So the mean products of every two models' errors,
one aggregate over the records, are all that the search for weights needs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_weights(products: np.ndarray) -> np.ndarray:
    """Weights of at least 0, adding up to 1, with the least w' products w.

    Tries every choice of models that get a weight, so it is meant for a
    handful of models. Single models come first: a blend is returned only if it
    is better than each of them.
    """
    count = len(products)
    scaled = products / (products.max() or 1.0)
    best, least = np.zeros(count), np.inf
    for size in range(1, count + 1):
        for chosen in map(list, combinations(range(count), size)):
            # At the least value all chosen models have the same slope.
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = scaled[np.ix_(chosen, chosen)], 0
            share = np.linalg.lstsq(system, np.append(np.zeros(size), 1.0), rcond=None)[0][:size]
            if share.min() < 0 or share.sum() <= 0:
                continue
            weights = np.zeros(count)
            weights[chosen] = share / share.sum()
            value = weights @ scaled @ weights
            if value < least:
                best, least = weights, value
    return best


def blend_models(df: DataFrame, name: str = "blend") -> tuple[DataFrame, DataFrame]:
    """Summary per model and the blend's predictions (model, record_id, actual, prediction).

    The summary has records, rmse, weight and blend_rmse. Only records that every
    model has scored count; a model's prediction for one is the mean over its
    rows, copies left out. Without such records both tables are empty.
    """
    spark = df.sparkSession
    rows = df.where(F.col("record_id").isNotNull()).distinct()
    models = [r.model for r in rows.select("model").distinct().orderBy("model").collect()]
    numbers = range(len(models))
    scored = rows.groupBy("record_id").agg(
        F.avg("actual").alias("actual"),
        *[F.avg(F.when(F.col("model") == model, F.col("prediction"))).alias(f"p{i}") for i, model in enumerate(models)])
    scored = scored.dropna().checkpoint()
    pairs = [(i, j) for i in numbers for j in numbers if i <= j]
    error = [F.col(f"p{i}") - F.col("actual") for i in numbers]
    found = scored.agg(F.count("*").alias("records"),
                       *[F.avg(error[i] * error[j]).alias(f"e{i}_{j}") for i, j in pairs]).first()
    summary, weights = [], np.zeros(len(models))
    if models and found.records:
        products = np.zeros((len(models), len(models)))
        for i, j in pairs:
            products[i, j] = products[j, i] = found[f"e{i}_{j}"]
        weights = best_weights(products)
        # Rounding must not lift the blend above a model that it equals.
        blend_rmse = float(np.sqrt(min(max(weights @ products @ weights, 0.0), products.diagonal().min())))
        summary = [(model, found.records, float(np.sqrt(products[i, i])), float(weights[i]), blend_rmse)
                   for i, model in enumerate(models)]
    blended = sum((F.col(f"p{i}") * float(weights[i]) for i in numbers), F.lit(0.0))
    return (spark.createDataFrame(summary, "model string, records long, rmse double, weight double, blend_rmse double"),
            scored.select(F.lit(name).alias("model"), "record_id", "actual", blended.alias("prediction")))
