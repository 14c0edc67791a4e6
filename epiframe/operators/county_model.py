"""The county model: boosted trees that estimate an area's confirmed cases from its
coordinates, state, county and deaths.

State and county names enter as indexes by falling training frequency. The index
table is joined to the rows, so the vocabulary never has to fit on the driver, and
is saved with the trees, so that new records are numbered as the training rows were.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from epiframe.operators.features import COUNTY_CATEGORIES, COUNTY_FEATURES, category_joiner, index_categories
from epiframe.operators.models import fit_pipeline, gbt_stages, predict, training_frame


@dataclass(frozen=True)
class CountyModel:
    trees: PipelineModel
    categories: DataFrame
    with_indexes: Callable[[DataFrame], DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Rows with ``prediction``; all five inputs must be present."""
        return predict(self.trees, self.with_indexes(df))

    def save(self, folder: str) -> None:
        self.trees.write().overwrite().save(f"{folder}/trees")
        self.categories.write.mode("overwrite").parquet(f"{folder}/categories")


def load_county_model(spark: SparkSession, folder: str) -> CountyModel:
    """The model saved in ``folder``."""
    categories = spark.read.parquet(f"{folder}/categories")
    return CountyModel(PipelineModel.load(f"{folder}/trees"), categories, category_joiner(categories, COUNTY_CATEGORIES))


def fit_county_model(train: DataFrame, label: str = "label", seed: int = 42) -> CountyModel:
    """Fit on rows with the five inputs, a label and record_id."""
    categories = index_categories(train, COUNTY_CATEGORIES)
    with_indexes = category_joiner(categories, COUNTY_CATEGORIES)
    rows = training_frame(with_indexes(train))
    try:
        trees = fit_pipeline(rows, gbt_stages(COUNTY_FEATURES, label, seed=seed))
    finally:
        rows.unpersist()
    return CountyModel(trees, categories, with_indexes)
