"""Document corpus to training tokens, in stages.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the columns of the documents table; the last one returns token
numbers. `run` writes every stage's result as a Parquet table and hands the
next stage that table, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.llm.contamination import without_items
from epiframe.llm.encoding import encode
from epiframe.llm.frames import read_table, written
from epiframe.llm.near_duplicates import without_near_duplicates
from epiframe.llm.quality import fit, good_texts
from epiframe.llm.repeated_lines import without_repeated_lines


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels table finds good."""
    return good_texts(docs, fit(docs, read_table(spark, sf_dir, "labels")))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return without_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without_items(docs, read_table(spark, sf_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token numbers of each document, with its other columns but the text."""
    return encode(docs, [c for c in docs.columns if c != "text"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
