"""Feature steps: category indexes, vector assembly and standardisation.

Model pipelines use MLlib's ``VectorAssembler`` and ``StandardScaler``. Category
indexes come from a table that is computed and joined with DataFrame operations:
no vocabulary is ranked in one task or held on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.ranking import global_row_number
from epiframe.operators.sizing import bounded_broadcast

COUNTY_CATEGORIES = ["province_state", "admin2"]
COUNTY_FEATURES = ["lat", "lon", "province_state_index", "admin2_index", "deaths"]


def index_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and distinct value: its row count and its index, 0 for the
    most frequent value, ties by value (code point order). NULL is not a
    value; unseen and NULL values map to the number of values of the column.
    """
    freq = None
    for c in cols:
        one = (df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value"))
               .agg(F.count(F.lit(1)).alias("frequency"))
               .withColumn("column_name", F.lit(c)))
        freq = one if freq is None else freq.unionByName(one)
    order = [F.col("column_name").asc(), F.col("frequency").desc(), F.col("value").asc()]
    numbered = global_row_number(freq, order, "_i")
    first = numbered.groupBy("column_name").agg(F.min("_i").alias("_first"))
    return (numbered.join(F.broadcast(first), "column_name")
            .select("column_name", "value", "frequency",
                    (F.col("_i") - F.col("_first")).alias("category_index")))


def category_joiner(categories: DataFrame, cols: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``<column>_index`` (double) for each of ``cols``.

    ``categories`` is a table of ``index_categories``. Names must match exactly;
    unseen and NULL ones get the number of the column's names. Small tables are
    broadcast, so that a name on very many rows does not end up in one task.
    """
    names = {c: categories.where(F.col("column_name") == c) for c in cols}
    sizes = {r["column_name"]: r["count"] for r in categories.groupBy("column_name").count().collect()}
    tables = {c: bounded_broadcast(table.select(F.col("value").alias(f"_{c}"),
                                                F.col("category_index").cast("double").alias(f"{c}_index")))
              for c, table in names.items()}

    def add(df: DataFrame) -> DataFrame:
        for c, table in tables.items():
            df = (df.join(table, F.col(c) == F.col(f"_{c}"), "left").drop(f"_{c}")
                  .withColumn(f"{c}_index", F.coalesce(f"{c}_index", F.lit(float(sizes.get(c, 0))))))
        return df

    return add


def assembler(cols: Sequence[str], output: str = "features", invalid: str = "error") -> VectorAssembler:
    """Pack columns into a vector, in order."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=invalid)


def standardizer(input_col: str = "raw_features", output_col: str = "features") -> StandardScaler:
    """Centre by the training mean and divide by the sample standard
    deviation; a constant feature becomes 0.0."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=True, withStd=True)


def assemble_county_features(clean: DataFrame) -> DataFrame:
    """County-model feature vectors [lat, lon, state index, county index,
    deaths] per county-model cleaned row, with label = confirmed."""
    indexed = category_joiner(index_categories(clean, COUNTY_CATEGORIES), COUNTY_CATEGORIES)(clean)
    return (assembler(COUNTY_FEATURES).transform(indexed)
            .select("record_id", vector_to_array("features").alias("features"),
                    F.col("confirmed").cast("double").alias("label")))


def standardize_columns(df: DataFrame, key: str, cols: Sequence[str],
                        output: str = "scaled_features") -> DataFrame:
    """Standardise ``cols`` across the rows of ``df``; returns key and array."""
    stages = [assembler(cols, "raw_features"), standardizer("raw_features", "scaled")]
    model = Pipeline(stages=stages).fit(df)
    return model.transform(df).select(key, vector_to_array("scaled").alias(output))
