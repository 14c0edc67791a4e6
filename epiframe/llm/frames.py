"""DataFrame helpers of the corpus jobs: table reads, folds and text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiframe.llm.arrays import slices, text_buffer
from epiframe.session import checkpoint_root, run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, a single file or a folder of part files."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows whose crc32 of the key's text leaves `fold` modulo `folds`.

    A NULL key belongs to no fold.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder and read from there on."""
    checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` as a Parquet table in a new folder under the shared checkpoint folder.

    For tables read more than once with different columns; the folder stays.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_texts(df: DataFrame, text: str, keep: Sequence[str], added: str,
              compute: Callable[[pa.Array], Sequence[pa.Array]]) -> DataFrame:
    """Columns `keep` of every row plus the columns that `compute` makes from its text.

    `added` is the DDL of the new columns; a kept column of the same name is
    replaced. `compute` gets an Arrow array of whole texts (NULL stays NULL)
    of about a megabyte and returns one array per new column.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in keep if c not in new.fieldNames()]
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_buffer(batch.column(width))
            for first, last in slices(offsets):
                part = batch.slice(first, last - first)
                columns = [*part.columns[:width], *compute(part.column(width))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    selected = df.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias("__text"))
    return selected.mapInArrow(run, schema)


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole buckets from rows sorted by bucket."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        bucket = table["bucket"].to_numpy()
        cut = int(np.searchsorted(bucket, bucket[-1]))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest
