"""Document likelihood under a unigram model with a subword lattice.

A word's probability has two parts. Its count in the training texts, less a
discount, gives the first. The discounted mass goes to the second: the sum
over all ways to spell the word in pieces of an existing subword vocabulary, by
a forward recursion in log space. So every text has a probability, and an
unseen word made of usual pieces costs less than a random one. Piece
probabilities start from the vocabulary's own scores and follow the pieces of
the distinct training words.

There is one such model of all training texts and one of each language that
holds a hundredth of them or more. A text's probability is the mean of what
these models give it, so its own language is never asked for. Within a text,
words that came before become likelier.

Documents are dealt out in blocks. A block asks for the words it holds, each
once, and gets their probabilities from the table of all words, which never
has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.arrays import Words, slices, text_buffer, words
from epiframe.llm.frames import in_fold, read_table, written
from epiframe.llm.pieces import Pieces, load_pieces, segment, text_words

BLOCK_CHARS = 16_000_000
PASSES = 3  # re-estimates of the pieces' probabilities
PRIOR = 100.0  # pieces' own scores count as much as so many pieces of words
STOP = 0.25  # chance that a word ends after a piece
LEAST_SHARE = 0.01  # of the training characters, for a language to have its own model
MEMORY = 2000.0  # the model counts as much as so many earlier words of the text


class Model(NamedTuple):
    """Figures of one model: training tokens, texts, discount, mass of the lattice."""

    total: int
    ends: int
    discount: float
    mass: float
    pieces: Pieces


def _spelled(found: Words, first: np.ndarray) -> pa.Array:
    """The words at the given positions as strings."""
    return pa.array([found.data[a:b].tobytes() for a, b in
                     zip(found.starts[first].tolist(), found.ends[first].tolist(), strict=True)], pa.binary())


def _parts(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about a megabyte of text, or of one longer text."""
    _, offsets = text_buffer(batch[text])
    for first, last in slices(offsets):
        yield batch.slice(first, last - first)


def _word_rows(docs: DataFrame, models: int) -> DataFrame:
    """(hash, word, n0, n1, ...) of the distinct words of each batch.

    n0 counts the training texts, each further column those of one language.
    """
    names = [f"n{i}" for i in range(models)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = []
            for part in _parts(batch, "text"):
                found = words(*text_buffer(part["text"]))
                learns, kind = (np.repeat(part[c].to_numpy(zero_copy_only=False), np.diff(found.offsets))
                                for c in ("learns", "kind"))
                hashes, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
                counts = [np.bincount(which[learns & ((kind == i) | (i == 0))], minlength=len(hashes))
                          for i in range(models)]
                tables.append(pa.table([pa.array(hashes.view(np.int64)), _spelled(found, first), *map(pa.array, counts)],
                                       names=["hash", "word", *names]))
            if tables:
                merged = pa.concat_tables(tables).group_by(["hash", "word"], use_threads=False).aggregate(
                    [(n, "sum") for n in names])
                yield from merged.rename_columns(["hash", "word", *names]).to_batches()

    return docs.select("text", "learns", "kind").mapInArrow(
        run, "hash long, word binary, " + ", ".join(f"{n} long" for n in names))


def _piece_scores(vocabulary: DataFrame, pieces: Pieces, models: int) -> list[np.ndarray]:
    """Log probability of each piece in each model, from the best spelling of its training words.

    Pieces that open a word and those that go on with it share out one each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((models, len(pieces.scores)), np.int64)
        for batch in batches:
            found = text_words(pieces, batch.column(0).cast(pa.string()))
            best = segment(pieces, found.points, found.starts, found.ends)
            parts = np.diff(found.offsets)
            for i in range(models):
                holds = np.repeat(batch.column(1 + i).to_numpy() > 0, parts)
                times = np.bincount(found.which[holds], minlength=len(best.counts))
                total[i] += np.bincount(best.numbers, np.repeat(times, best.counts), total.shape[1]).astype(np.int64)
        model, used = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(model), pa.array(used), pa.array(total[model, used])],
                                         names=["model", "piece", "n"])

    rows = (vocabulary.where("n0 > 0").select("word", *(f"n{i}" for i in range(models)))
            .mapInArrow(run, "model long, piece long, n long")
            .groupBy("model", "piece").agg(F.sum("n").alias("n")).toArrow())
    own = np.exp(pieces.scores - pieces.scores.max())
    counts = np.tile(PRIOR * own / own.sum(), (models, 1))
    counts[rows["model"].to_numpy(), rows["piece"].to_numpy()] += rows["n"].to_numpy()
    opens = np.array([t.startswith(b" ") for t in pieces.texts])
    for group in (opens, ~opens):
        counts[:, group] /= counts[:, group].sum(axis=1, keepdims=True)
    return list(np.log(np.maximum(counts, 1e-15)))


def _languages(docs: DataFrame) -> list[str]:
    """Languages with their own model, at most 1 / LEAST_SHARE."""
    sizes = docs.where("learns").groupBy("language").agg(F.sum(F.length("text")).alias("chars"))
    least = LEAST_SHARE * (sizes.agg(F.sum("chars")).first()[0] or 0)
    large = sizes.where(F.col("language").isNotNull() & (F.col("chars") > 0) & (F.col("chars") >= least))
    return sorted(row.language for row in large.collect())


def _fit(docs: DataFrame, vocabulary: DataFrame, pieces: Pieces, models: int) -> list[Model]:
    """The model of all training texts, then those of the languages."""
    sums = [f(i) for i in range(models) for f in (
        lambda i: F.sum(f"n{i}"), lambda i: F.count_if(F.col(f"n{i}") > 0),
        lambda i: F.count_if(F.col(f"n{i}") == 1), lambda i: F.count_if(F.col(f"n{i}") == 2))]
    figures = np.array([x or 0 for x in vocabulary.agg(*sums).first()]).reshape(models, 4).tolist()
    texts = docs.agg(*(F.count_if(F.col("learns") & (F.lit(i == 0) | (F.col("kind") == i)))
                       for i in range(models))).first()
    scores = [pieces.scores] * models
    for _ in range(PASSES):
        scores = _piece_scores(vocabulary, pieces._replace(scores=scores[0]), models)
    fitted = []
    for (n, distinct, once, twice), ends, own in zip(figures, texts, scores, strict=True):
        discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
        mass = discount * (distinct + (ends > 0)) / (n + ends) if n + ends else 1 - STOP
        fitted.append(Model(n + ends, ends, discount, mass, pieces._replace(scores=own + np.log(1 - STOP))))
    return fitted


def _prices(vocabulary: DataFrame, fitted: list[Model]) -> DataFrame:
    """(hash, n, prices): each word's count and its log10 probability in each model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_words(fitted[0].pieces, batch.column(1).cast(pa.string()))
            prices = np.empty((len(batch), len(fitted)), np.float32)
            for i, model in enumerate(fitted):
                every = segment(model.pieces, found.points, found.starts, found.ends, every=True)
                sums = np.concatenate([[0.0], np.cumsum(every.scores[found.which])])[found.offsets]
                lattice = np.log(model.mass * STOP / (1 - STOP)) + np.diff(sums)
                n = batch.column(2 + i).to_numpy()
                counted = np.log(np.maximum(n - model.discount, 1e-300) / max(model.total, 1))
                prices[:, i] = np.logaddexp(counted, lattice) / np.log(10)
            bounds = np.arange(len(batch) + 1, dtype=np.int32) * len(fitted)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.ListArray.from_arrays(pa.array(bounds), pa.array(prices.ravel()))],
                names=["hash", "n", "prices"])

    return (vocabulary.select("hash", "word", *(f"n{i}" for i in range(len(fitted))))
            .mapInArrow(run, "hash long, n long, prices array<float>"))


def _earlier(which: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each word came before in its text."""
    order = np.lexsort((which, text))
    fresh = (np.diff(which[order], prepend=-1) != 0) | (np.diff(text[order], prepend=-1) != 0)
    starts = np.flatnonzero(fresh)
    times = np.empty(len(order), np.int64)
    times[order] = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return times


def log_likelihood(df: DataFrame, learns: str, key: str = "doc_id", text: str = "text",
                   language: str = "lang", model: str | None = None) -> DataFrame:
    """Per row: key, learns, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words of the text (A-Z lower-cased) and one end. The rows
    whose condition `learns` holds are the training texts; `language`, if there
    is such a column, is read from them alone. score is the model's log10
    probability of the text. base_score is that of add-half smoothed counts,
    which give every unseen word the same share. An empty or NULL text is its
    end alone.
    """
    named = F.col(language).cast("string") if language in df.columns else F.lit(None).cast("string")
    docs = df.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"),
                     F.coalesce(F.expr(learns), F.lit(False)).alias("learns"), named.alias("language"))
    languages = _languages(docs)
    models = 1 + len(languages)
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("language")) if languages else F.lit(0)
    docs = docs.withColumn("kind", F.coalesce(place, F.lit(0)).cast("int")).drop("language")
    vocabulary = written(_word_rows(docs, models).groupBy("hash", "word").agg(
        *(F.sum(f"n{i}").alias(f"n{i}") for i in range(models))), "likelihood")
    fitted = _fit(docs, vocabulary, load_pieces(model), models)
    distinct = vocabulary.where("n0 > 0").count()
    total, ends = fitted[0].total, fitted[0].ends
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    dealt = (docs.select("key", "text", "learns", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)).cast("int").alias("block"))
             .repartition(blocks, "block"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            fresh: dict[int, list[np.ndarray]] = {}
            for part in _parts(batch, "text"):
                found = words(*text_buffer(part["text"]))
                owner = np.repeat(part["block"].to_numpy(), np.diff(found.offsets))
                for one in np.unique(owner).tolist():
                    fresh.setdefault(one, []).append(np.unique(found.hashes[owner == one]))
            for one, hashes in fresh.items():
                held[one] = np.unique(np.concatenate([*hashes, *([held[one]] if one in held else [])]))
        for one, hashes in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(hashes), one, np.int32)), pa.array(hashes.view(np.int64))],
                names=["block", "hash"])

    # Both readers of `dealt` take all its columns, so that Spark deals the texts out once.
    asked = dealt.mapInArrow(ask, "block int, hash long")
    answers = asked.join(_prices(vocabulary, fitted), "hash").repartition(blocks, "block")
    end_known = int(ends > 0)
    end_prices = [np.log10(max(m.ends - m.discount, 1e-3) / m.total) if m.total else np.log10(STOP) for m in fitted]
    spread = total + 0.5 * (distinct + end_known + 1)
    schema = (docs.select("key", "learns").schema.add("n_tokens", "long").add("n_known", "long")
              .add("train_tokens", "long").add("base_score", "double").add("score", "double"))

    def score(texts: pa.Table, table: pa.Table) -> pa.Table:
        hashes = table["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        hashes, n = hashes[order], table["n"].to_numpy()[order]
        prices = pc.list_flatten(table["prices"]).to_numpy().reshape(-1, models)[order]
        base = np.log10((n + 0.5) / spread)
        parts = []
        for whole in texts.to_batches():
            for batch in _parts(whole, "text"):
                found = words(*text_buffer(batch["text"]))
                at, size = np.searchsorted(hashes, found.hashes), np.diff(found.offsets)
                owner = np.repeat(np.arange(len(batch)), size)
                before = np.arange(len(at)) - np.repeat(found.offsets[:-1], size)
                times = _earlier(at, owner)

                def by_text(values: np.ndarray, owner: np.ndarray = owner, count: int = len(batch)) -> np.ndarray:
                    return np.bincount(owner, values, count)

                each = np.stack([
                    by_text(np.log10((times + MEMORY * 10.0 ** prices[at, i].astype(float)) / (before + MEMORY)))
                    + end_prices[i] + np.log10(MEMORY / (size + MEMORY)) for i in range(models)])
                mean = np.logaddexp.reduce(each * np.log(10), axis=0) / np.log(10) - np.log10(models)
                parts.append(pa.RecordBatch.from_arrays(
                    [batch["key"], batch["learns"], pa.array(size + 1),
                     pa.array(by_text(n[at] > 0).astype(np.int64) + end_known),
                     pa.array(np.full(len(batch), total)),
                     pa.array(by_text(base[at]) + np.log10((ends + 0.5) / spread)), pa.array(mean)],
                    names=schema.fieldNames()))
        return pa.Table.from_batches(parts) if parts else pa.table(
            {f.name: pa.array([], t) for f, t in zip(schema.fields, _arrow_types(schema), strict=True)})

    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    return scored.withColumnRenamed("key", key)


def _arrow_types(schema) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in schema.fields]


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document, learned from four fifths of them."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", in_fold("doc_id", 5, 1))
    scores = log_likelihood(documents, "not held_out")
    return scores.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
