"""Toxicity scores from a lexicon, misspellings included, and its context.

The lexicon is learned: term stems (starts of words) that labelled toxic texts
share and clean ones lack. The stems form a trie, and the trie intersected
with Levenshtein automata becomes one table of states, which finds every word
starting with a stem, or with one edit of a longer stem whose first letter is
right. Running it over a batch reads one letter of all words at a time.

Each match scores the log odds of its stem and spelling among labelled texts,
plus the mean log odds of the words around it, so that a term which clean
texts only report or quote counts less there than as abuse. The best match
and the number of matches give the text's probability by logistic regression.
An empty or NULL text, like any text without a match, gets the rate of toxic
texts among those without one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from epiframe.llm.arrays import running_hash, text_buffer
from epiframe.llm.frames import in_fold, map_texts, read_table
from epiframe.llm.quality import labelled_sample

TRAINING_TEXTS = 9000
LEXICON_TERMS = 120
STEM_LETTERS = range(4, 13)
FUZZY_FROM = 5
WINDOW = 4
CONTEXT_BITS = 12
FLAG_FROM = 0.3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point of the basic plane is a letter or digit."""
    return np.array([chr(c).isalnum() for c in range(1 << 16)])


class Matcher(NamedTuple):
    """Transition table; symbols maps code points to its columns."""

    symbols: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray  # 0: none, else 1 + 2 * term + (1 if misspelled)


class ToxicityModel(NamedTuple):
    matcher: Matcher
    match_odds: np.ndarray
    context_odds: np.ndarray
    layer: np.ndarray  # bias, best match, log of matches
    unmatched: float


def build_matcher(terms: list[str]) -> Matcher:
    """Determinised product of the terms' trie and one-edit automata."""
    alphabet = sorted(set("".join(terms)))
    symbols = np.zeros(1 << 16, np.uint8)
    for k, letter in enumerate(alphabet):
        symbols[ord(letter)] = k + 1
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    fuzzy_below = [False]  # whether a term that allows an edit lies below the node
    for t, term in enumerate(terms):
        node = 0
        for letter in term:
            symbol = int(symbols[ord(letter)])
            if symbol not in children[node]:
                children[node][symbol] = len(children)
                children.append({})
                fuzzy_below.append(False)
            node = children[node][symbol]
            fuzzy_below[node] |= len(term) >= FUZZY_FROM
        ends[node] = t

    def step(places: frozenset, symbol: int) -> tuple[frozenset, int]:
        out, accept = set(), 0
        for node, edits in places:
            if symbol in children[node]:
                out.add((children[node][symbol], edits))
            if edits == 0 and node:
                out.add((node, 1))  # an added letter
                for child in children[node].values():
                    out.add((child, 1))  # a wrong letter
                    if symbol in children[child]:
                        out.add((children[child][symbol], 1))  # a missing letter
        out = {(n, e) for n, e in out if e == 0 or fuzzy_below[n]}
        for node, edits in sorted(out, key=lambda p: (p[1], p[0])):
            if node in ends and (edits == 0 or len(terms[ends[node]]) >= FUZZY_FROM):
                accept = 1 + 2 * ends[node] + edits
                break
        return frozenset(out), accept

    # A state is a set of places and the match so far; an exact match is final.
    start = (frozenset({(0, 0)}), 0)
    numbers, queue, moves = {start: 0}, [start], []
    for places, best in queue:
        row = []
        for symbol in range(len(alphabet) + 1):
            if best % 2 == 1:
                following = (frozenset(), best)
            else:
                reached, accept = step(places, symbol)
                following = (reached, accept if accept % 2 == 1 or not best else best)
            if following not in numbers:
                numbers[following] = len(queue)
                queue.append(following)
            row.append(numbers[following])
        moves.append(row)
    return Matcher(symbols, np.array(moves, np.int32), np.array([best for _, best in queue], np.int32))


class Matches(NamedTuple):
    """Matches of some texts: text number, kind of match, and context bucket
    numbers of the words within the window (-1: none), one row per match."""

    text: np.ndarray
    kind: np.ndarray
    context: np.ndarray


def find(matcher: Matcher, texts: pa.Array) -> Matches:
    data, offsets = text_buffer(pc.utf8_lower(texts))
    leads = (data & 0xC0) != 0x80
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    position = np.concatenate([[0], np.cumsum(leads)])
    offsets = position[offsets]
    basic = np.minimum(points, 0xFFFF)
    inside = np.concatenate([[False], _letters()[basic], [False]])
    fresh = np.zeros(len(points) + 1, bool)
    fresh[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | fresh[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | fresh[1:])) + 1
    symbols = np.concatenate([matcher.symbols[basic], [0]])
    state = np.zeros(len(starts), np.int32)
    live, at = np.arange(len(starts)), 0
    while len(live):
        state[live] = matcher.moves[state[live], symbols[starts[live] + at]]
        at += 1
        live = live[(starts[live] + at < ends[live]) & (state[live] != dead_state(matcher))]
    kinds = matcher.accepts[state]
    hits = np.flatnonzero(kinds)
    owner = np.searchsorted(offsets, starts[hits], "right") - 1
    near = hits[:, None] + np.array([k for k in range(-WINDOW, WINDOW + 1) if k])
    first, last = np.searchsorted(starts, offsets[owner]), np.searchsorted(starts, offsets[owner + 1])
    valid = (near >= first[:, None]) & (near < last[:, None])
    near = np.clip(near, 0, max(0, len(starts) - 1))
    sums, back = running_hash((points & 0xFF).astype(np.uint8))
    hashes = (sums[ends[near]] - sums[starts[near]]) * back[starts[near]] if len(hits) else near.astype(np.uint64)
    buckets = (hashes >> np.uint64(64 - CONTEXT_BITS)).astype(np.int64)
    return Matches(owner, kinds[hits], np.where(valid, buckets, -1))


def dead_state(matcher: Matcher) -> int:
    """The state from which no word can match any more, or -1."""
    stuck = (matcher.moves == np.arange(len(matcher.moves))[:, None]).all(axis=1) & (matcher.accepts == 0)
    return int(np.flatnonzero(stuck)[0]) if stuck.any() else -1


def learn_terms(texts: list[str], toxic: np.ndarray, limit: int = LEXICON_TERMS) -> list[str]:
    """Stems that together mark the toxic texts, best first.

    A stem gains the weights of the toxic texts that hold it, less three for
    each clean text. A text's weight halves with each stem chosen for it, so
    stems that only travel with chosen ones soon gain nothing.
    """
    letters = _letters()

    def stems(text: str) -> set[str]:
        split = "".join(c if ord(c) < 1 << 16 and letters[ord(c)] else " " for c in set(text))
        table = dict(zip(map(ord, set(text)), split, strict=True))
        return {w[:k] for w in set(text.translate(table).split()) for k in STEM_LETTERS if k <= len(w)}

    holders: dict[str, list[int]] = defaultdict(list)
    for i in np.flatnonzero(toxic):
        for stem in stems(texts[i]):
            holders[stem].append(int(i))
    holders = {s: d for s, d in holders.items() if len(d) >= 4}
    clean: Counter[str] = Counter()
    for i in np.flatnonzero(toxic == 0):
        clean.update(stems(texts[i]) & holders.keys())
    found = {s: np.array(d) for s, d in holders.items() if len(d) > 3 * clean[s]}
    weight, chosen = toxic.astype(float), []
    while found and len(chosen) < limit:
        gains = {s: weight[d].sum() - 3 * clean[s] for s, d in found.items()}
        best = max(gains, key=lambda s: (gains[s], len(s), s))
        if gains[best] < 4:
            break
        chosen.append(best)
        weight[found[best]] /= 2
        found = {s: d for s, d in found.items() if gains[s] >= 4 and not s.startswith(best) and not best.startswith(s)}
    return chosen


def _text_features(model: ToxicityModel, matches: Matches, count: int) -> np.ndarray:
    odds = np.append(model.context_odds, 0.0)[matches.context]
    scores = model.match_odds[matches.kind] + odds.mean(axis=1)
    best = np.full(count, -np.inf)
    np.maximum.at(best, matches.text, scores)
    counts = np.bincount(matches.text, minlength=count)
    return np.column_stack([np.ones(count), np.where(counts > 0, best, 0.0), np.log1p(counts)])


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Learn lexicon, match and context odds and the logistic layer."""
    texts = [(t or "").lower() for t in texts]
    once = {t: i for i, t in enumerate(texts)}  # copies would vouch for their chance words
    kept = sorted(once.values())
    texts, toxic = [texts[i] for i in kept], toxic[kept]
    terms = learn_terms(texts, toxic)
    matcher = build_matcher(terms)
    parts = [find(matcher, pa.array(texts[i : i + 200] or [""])) for i in range(0, max(1, len(texts)), 200)]
    matches = Matches(*(np.concatenate(c) if parts else np.zeros(0, int) for c in
                        zip(*((p.text + 200 * k, p.kind, p.context) for k, p in enumerate(parts)), strict=True)))
    totals = np.array([(toxic == 0).sum(), toxic.sum()]) + 1.0

    def odds(pairs: np.ndarray, size: int, prior: float) -> np.ndarray:
        """Log odds by value of (text, value) pairs, counted once a text."""
        pairs = np.unique(pairs, axis=0)
        by = [np.bincount(pairs[toxic[pairs[:, 0]] == k, 1], minlength=size) + prior for k in (0, 1)]
        return np.log(by[1] / totals[1]) - np.log(by[0] / totals[0])

    match_odds = odds(np.column_stack([matches.text, matches.kind]), 2 * len(terms) + 1, 0.5)
    flat = np.column_stack([np.repeat(matches.text, matches.context.shape[1] if len(parts) else 1),
                            matches.context.ravel()])
    flat = flat[flat[:, 1] >= 0]
    context = odds(flat, 1 << CONTEXT_BITS, 20.0) - np.log(totals[0] / totals[1])
    matched = np.unique(matches.text)
    common = np.log((toxic[matched].sum() + 20) / ((toxic[matched] == 0).sum() + 20))
    context = np.clip(context - common, -3, 0) * (common > 0)
    without = np.ones(len(texts), bool)
    without[matched] = False
    unmatched = float((toxic[without].sum() + 0.5) / (without.sum() + 10))
    model = ToxicityModel(matcher, match_odds, context, np.zeros(3), min(unmatched, FLAG_FROM / 2))
    x, y = _text_features(model, matches, len(texts))[~without], toxic[~without]
    layer = np.array([0.0, 1.0, 0.0])
    prior, strength = layer.copy(), np.array([0.1, 1.0, 1.0])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ layer, -30, 30)))
        slope = x.T @ (chance - y) + strength * (layer - prior)
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(strength)
        layer = layer - np.linalg.solve(curve, slope)
    return model._replace(layer=layer)


def toxicity_of(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability of toxicity of each text."""
    matches = find(model.matcher, texts)
    x = _text_features(model, matches, len(texts))
    chance = 1 / (1 + np.exp(-np.clip(x @ model.layer, -30, 30)))
    return np.where(x[:, 2] > 0, chance, model.unmatched)


def fit(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on at most `limit` of the rows of `labels` (doc_id, toxic).

    Repeated texts count once and NULL ones as empty. Without any labelled text
    no term is known, and every text gets the same low score.
    """
    sample = labelled_sample(documents, labels, "toxic", limit).toArrow().sort_by([("text", "ascending")])
    return train(sample["text"].to_pylist(), sample["label"].to_numpy().astype(int))


def score(df: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text",
          threshold: float = FLAG_FROM) -> DataFrame:
    """Columns `keep` plus score (double) and predicted (1 from `threshold` on)."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        chance = toxicity_of(model, texts)
        return [pa.array(chance), pa.array((chance >= threshold).astype(np.int32))]

    return map_texts(df, text, keep, "score double, predicted int", compute)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = fit(documents, labels.where(~in_fold("doc_id", 4, 2)))
    flagged = documents.withColumn("held_out", in_fold("doc_id", 4, 2))
    return score(flagged, model, ["doc_id", "held_out"])
