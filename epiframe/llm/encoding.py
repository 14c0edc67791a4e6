"""SentencePiece encoding and decoding, and token counts.

Both use the best segmentation of each distinct word of a batch; see `pieces`
for how words share the work and how very long ones are scanned in chunks.
Encoding loses nothing: decoding the numbers gives back the text, whatever
white space or rare characters it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epiframe.llm.arrays import text_buffer
from epiframe.llm.frames import map_texts, read_table
from epiframe.llm.pieces import Pieces, load_pieces, segment, text_words


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def encode_batch(pieces: Pieces, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers of the texts, and offsets by text."""
    found = text_words(pieces, texts)
    best = segment(pieces, found.points, found.starts, found.ends)
    sizes = best.counts[found.which]
    numbers = best.numbers[_ranges(best.bounds[found.which], sizes)]
    return numbers, np.concatenate([[0], np.cumsum(sizes)])[found.offsets]


def decode_batch(pieces: Pieces, numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts of the piece numbers; the space before each text is taken off."""
    joined = np.frombuffer(b"".join(pieces.texts), np.uint8)
    sizes = np.array([len(t) for t in pieces.texts])
    starts = np.cumsum(sizes) - sizes
    data = joined[_ranges(starts[numbers], sizes[numbers])]
    bounds = np.concatenate([[0], np.cumsum(sizes[numbers])])[offsets]
    full = np.diff(bounds) > 0
    keep = np.ones(len(data), bool)
    keep[bounds[:-1][full]] = False
    bounds = bounds - np.concatenate([[0], np.cumsum(full)])
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(data[keep].tobytes())])


def encode(df: DataFrame, keep: list[str], text: str = "text", model: str | None = None) -> DataFrame:
    """Columns `keep`, token_ids (array<int>), n_tokens and restored.

    restored tells whether decoding token_ids gave the text again. An empty or
    NULL text has no tokens and counts as restored.
    """
    pieces = load_pieces(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        numbers, offsets = encode_batch(pieces, texts)
        data, bounds = text_buffer(texts)
        again, again_bounds = text_buffer(decode_batch(pieces, numbers, offsets))
        same = np.diff(bounds) == np.diff(again_bounds)
        if not np.array_equal(data, again):
            same &= [data[a:b].tobytes() == again[c:d].tobytes() for a, b, c, d in
                     zip(bounds[:-1], bounds[1:], again_bounds[:-1], again_bounds[1:], strict=True)]
        return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(numbers)),
                pa.array(np.diff(offsets)), pa.array(same)]

    return map_texts(df, text, keep, "token_ids array<int>, n_tokens long, restored boolean", compute)


def decode(df: DataFrame, keep: list[str], token_ids: str = "token_ids", model: str | None = None) -> DataFrame:
    """Columns `keep` and the text of each row's token_ids; NULL gives an empty text."""
    pieces = load_pieces(model)
    kept = [c for c in keep if c != "text"]
    schema = df.select(*kept).schema.add("text", "string")

    def run(batches):
        for batch in batches:
            ids = batch.column(len(kept))
            counts = np.array([len(x) if x.is_valid else 0 for x in ids], np.int64)
            offsets = np.concatenate([[0], np.cumsum(counts)])
            texts = decode_batch(pieces, ids.flatten().to_numpy(), offsets)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], texts], names=schema.fieldNames())

    return df.select(*kept, token_ids).mapInArrow(run, schema)


def count_tokens(df: DataFrame, keep: list[str], text: str = "text", model: str | None = None) -> DataFrame:
    """Columns `keep` and n_tokens, the pieces of the text's best segmentation.

    Distinct words share the scores of common prefixes in a trie, whose end
    nodes hold the counts. An empty or NULL text has 0.
    """
    pieces = load_pieces(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = text_words(pieces, texts)
        counts = segment(pieces, found.points, found.starts, found.ends, path=False).counts
        return [pa.array(np.diff(np.concatenate([[0], np.cumsum(counts[found.which])])[found.offsets]))]

    return map_texts(df, text, keep, "n_tokens long", compute)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token numbers of every document."""
    return encode(read_table(spark, tables_dir, "documents"), ["doc_id"])


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), ["doc_id"])
