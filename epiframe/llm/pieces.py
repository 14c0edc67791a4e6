"""A subword vocabulary and the segmentation of many words at once.

Texts are read as a SentencePiece model reads them: spaces become U+2581, one
more stands before the text, and a character without a piece of its own is
spelled in UTF-8 byte pieces. No piece holds U+2581 after another character,
so a text falls into words (runs of U+2581 with what follows) that can be
segmented one by one, each distinct word once.

The distinct words of a batch form a trie, built level by level. A node's
forward score is computed once from its ancestors, for all words that share
the prefix. The score is that of the best segmentation (maximum) or of all
segmentations together (sum of probabilities in log space).

Words longer than a chunk go through a parallel scan instead. Every chunk
gives a matrix from the forward scores before it to the scores at its end;
the matrices combine associatively into the true scores at all boundaries, and
the best path is traced back in all chunks at the same time.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from epiframe.llm.arrays import mix, running_sums, text_buffer

SPACE = 0x2581
BYTE_POINTS = 0x110000  # code points from here on stand for single bytes
LITERAL_SPACE = BYTE_POINTS + 256  # U+2581 in the text itself
CHUNK = 128
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Pieces(NamedTuple):
    """Pieces by number; lookup tables by length in characters."""

    scores: np.ndarray
    texts: list[bytes]
    hashes: list[np.ndarray]
    numbers: list[np.ndarray]
    filter: np.ndarray
    single: np.ndarray  # whether a code point has a piece of its own
    joined: np.ndarray  # whether a code point is part of a longer piece
    byte_numbers: np.ndarray


def string_hash(points: np.ndarray) -> int:
    total = 0
    for value in mix(points.astype(np.uint64) + np.uint64(1)).tolist():
        total = (total * int(_STEP) + value) % (1 << 64)
    return total


def load_pieces(path: str | None = None) -> Pieces:
    """Pieces and unigram scores of a SentencePiece model with byte pieces.

    `path` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR. The
    scores of a BPE model are its merge ranks, not probabilities; a piece of
    rank r then gets Zipf's probability, in proportion to 1 / (r + 2). Scores
    are rounded to 1/256, so sums of them are exact and ties are true ties.
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    count = model.get_piece_size()
    strings = [model.id_to_piece(i) for i in range(count)]
    raw = np.array([model.get_score(i) for i in range(count)])
    byte_numbers = np.full(256, -1)
    normal = []
    for i, piece in enumerate(strings):
        if model.is_byte(i):
            byte_numbers[int(piece[3:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            normal.append(i)
    if (byte_numbers < 0).any():
        raise ValueError(f"{path} has no byte pieces; texts could not be restored")
    scores = np.full(count, raw[normal].min())
    scores[normal] = raw[normal]
    if (raw[normal] == np.round(raw[normal])).all():
        ranks = np.argsort(np.argsort(-raw[normal], kind="stable"))
        weights = 1 / (ranks + 2.0)
        scores[normal] = np.log(weights / weights.sum())
    scores[byte_numbers] = scores[normal].min() - 10
    single, joined = np.zeros(LITERAL_SPACE + 1, bool), np.zeros(LITERAL_SPACE + 1, bool)
    single[[ord(strings[i]) for i in normal if len(strings[i]) == 1]] = True
    by_length: dict[int, list[tuple[int, int]]] = {1: [(string_hash(np.array([BYTE_POINTS + b])), int(n))
                                                       for b, n in enumerate(byte_numbers)]}
    for i in normal:
        points = np.array([ord(c) for c in strings[i]])
        if not single[points].all():
            continue
        if SPACE in points[1:] and (points[: np.flatnonzero(points == SPACE)[-1]] != SPACE).any():
            raise ValueError(f"{path} has pieces that span words")
        joined[points] |= len(points) > 1
        by_length.setdefault(len(points), []).append((string_hash(points), i))
    tables = [sorted(by_length.get(n, [])) for n in range(1, max(by_length) + 1)]
    hashes = [np.array([h for h, _ in t], np.uint64) for t in tables]
    present = np.zeros(1 << 20, bool)
    for h in hashes:
        present[h >> np.uint64(44)] = True
    texts = [s.replace("▁", " ").encode() for s in strings]
    for value, number in enumerate(byte_numbers):
        texts[number] = bytes([value])
    return Pieces(np.round(scores * 256) / 256, texts, hashes, [np.array([i for _, i in t], np.int32) for t in tables],
                  present, single, joined, byte_numbers)


def _find(pieces: Pieces, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes that are pieces of this length, and their numbers."""
    at = np.flatnonzero(pieces.filter[hashes >> np.uint64(44)])
    table = pieces.hashes[length - 1]
    if not len(table) or not len(at):
        return at[:0], at[:0]
    row = np.minimum(np.searchsorted(table, hashes[at]), len(table) - 1)
    found = table[row] == hashes[at]
    return at[found], pieces.numbers[length - 1][row[found]]


class TextWords(NamedTuple):
    """Distinct words of some texts; text i has which[offsets[i]:offsets[i + 1]]."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    which: np.ndarray
    offsets: np.ndarray


def text_words(pieces: Pieces, texts: pa.Array) -> TextWords:
    """Texts as code points cut into words; an empty or NULL text has none."""
    data, offsets = text_buffer(texts)
    position = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    offsets = position[offsets]
    points[points == SPACE] = LITERAL_SPACE
    points[points == 32] = SPACE
    full = offsets[:-1][np.diff(offsets) > 0]
    points = np.insert(points, full, SPACE)
    offsets = offsets + np.searchsorted(full, offsets)
    unknown = np.flatnonzero(~pieces.single[points])
    if len(unknown):
        code = np.where(points[unknown] == LITERAL_SPACE, SPACE, points[unknown])
        size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        width = np.ones(len(points), np.int64)
        width[unknown] = size
        place = np.concatenate([[0], np.cumsum(width)])
        points = np.repeat(points, width)
        for k in range(4):
            longer = size > k
            c, s = code[longer], size[longer]
            value = (c >> (6 * (s - 1 - k))) & 0x3F | 0x80
            lead = np.choose(s - 1, [c, c >> 6 | 0xC0, c >> 12 | 0xE0, c >> 18 | 0xF0])
            points[place[unknown[longer]] + k] = BYTE_POINTS + (lead if k == 0 else value)
        offsets = place[offsets]
    cut = np.zeros(len(points) + 1, bool)
    alone = ~pieces.joined[points]
    cut[:-1] = alone | (points == SPACE)
    cut[1:-1] &= alone[1:] | (points[:-1] != SPACE)
    cut[1:] |= alone
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    starts, ends = bounds[:-1], bounds[1:]
    sums, back = running_sums(mix(points.astype(np.uint64) + np.uint64(1)))
    hashes = (sums[ends] - sums[starts]) * back[starts]
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return TextWords(points, starts[first], ends[first], which, np.searchsorted(starts, offsets))


class Segmented(NamedTuple):
    """Forward score and number of pieces of each word; with a path, word w has
    numbers[bounds[w]:bounds[w + 1]]."""

    scores: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


def segment(pieces: Pieces, points: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            every: bool = False, path: bool = True) -> Segmented:
    """Best segmentation of each word, or the score of every one together."""
    sizes = ends - starts
    longest = len(pieces.hashes)
    powers = np.array([pow(int(_STEP), k, 1 << 64) for k in range(longest + 1)], np.uint64)
    values = mix(points.astype(np.uint64) + np.uint64(1))
    short = np.flatnonzero(sizes <= CHUNK)
    node = np.zeros(len(sizes), np.int64)  # of each word so far; node 0 is the root
    hashes, score = [np.zeros(1, np.uint64)], [np.zeros(1)]
    count, number, source = [np.zeros(1, np.int64)], [np.zeros(1, np.int32)], [np.zeros(1, np.int64)]
    above = np.zeros((1, longest), np.int64)  # ancestors of the last level's nodes, nearest first
    level_start, total, depth, live = 0, 1, 0, short[sizes[short] > 0]
    all_hashes, all_scores, all_counts = hashes[0], score[0], count[0]
    capacity = 1
    while len(live):
        parent = node[live]
        own = all_hashes[parent] * _STEP + values[starts[live] + depth]
        fresh, first, which = np.unique(own, return_index=True, return_inverse=True)
        parents = parent[first]
        above = np.column_stack([parents, above[parents - level_start][:, :-1]])
        best = np.full(len(fresh), -np.inf)
        steps, via, origin = np.zeros(len(fresh), np.int64), np.zeros(len(fresh), np.int32), np.zeros(len(fresh), np.int64)
        for length in range(min(depth + 1, longest), 0, -1):
            ancestors = above[:, length - 1]
            at, numbers = _find(pieces, length, fresh - all_hashes[ancestors] * powers[length])
            reached = all_scores[ancestors[at]] + pieces.scores[numbers]
            if every:
                best[at] = np.logaddexp(best[at], reached)
                continue
            better = reached > best[at]
            at, numbers = at[better], numbers[better]
            best[at], via[at], origin[at] = reached[better], numbers, ancestors[at]
            steps[at] = all_counts[ancestors[at]] + 1
        level_start, total = total, total + len(fresh)
        if total > capacity:  # arrays grow by doubling
            capacity = 2 * total
            all_hashes, all_scores, all_counts = (np.resize(a, capacity) for a in (all_hashes, all_scores, all_counts))
        all_hashes[level_start:total], all_scores[level_start:total] = fresh, best
        all_counts[level_start:total] = steps
        number.append(via)
        source.append(origin)
        node[live] = level_start + which
        depth += 1
        live = live[sizes[live] > depth]
    scores, counts = all_scores[node], all_counts[node]
    long = np.flatnonzero(sizes > CHUNK)
    paths = {}
    for w in long:
        scores[w], paths[w] = _scan(pieces, values[starts[w] : ends[w]], every)
        counts[w] = len(paths[w])
    bounds = np.concatenate([[0], np.cumsum(counts)])
    numbers = np.zeros(bounds[-1] if path and not every else 0, np.int32)
    if len(numbers):
        number, source = np.concatenate(number), np.concatenate(source)
        at, now = bounds[1:][short] - 1, node[short]
        while len(now):
            going = now > 0
            at, now = at[going], now[going]
            numbers[at] = number[now]
            at, now = at - 1, source[now]
        for w, found in paths.items():
            numbers[bounds[w] : bounds[w + 1]] = found
    return Segmented(scores, counts, numbers, bounds)


def _scan(pieces: Pieces, values: np.ndarray, every: bool) -> tuple[float, np.ndarray]:
    """Score and path of one long word by chunks; see the module's text."""
    size, longest = len(values), len(pieces.hashes)
    chunks = -(-size // CHUNK)
    edge = np.full((chunks * CHUNK, longest), -np.inf)  # score of the piece ending here, by length
    via = np.zeros((size, longest), np.int32)
    window = np.zeros(size, np.uint64)
    for length in range(1, min(longest, size) + 1):
        window = window[: size - length + 1] * _STEP + values[length - 1 :]
        at, numbers = _find(pieces, length, window)
        edge[at + length - 1, length - 1] = pieces.scores[numbers]
        via[at + length - 1, length - 1] = numbers
    add = np.logaddexp if every else np.maximum
    steps = edge.reshape(chunks, CHUNK, longest)
    # held[c, b, t]: score at t of chunk c if only the b-th last place before it counts.
    held = np.full((chunks, longest, longest + CHUNK), -np.inf)
    held[:, np.arange(longest), longest - 1 - np.arange(longest)] = 0
    for t in range(CHUNK):
        reach = held[:, :, t : t + longest][:, :, ::-1] + steps[:, t, None, :]
        held[:, :, longest + t] = add.reduce(reach, axis=2)
    state = np.full(longest, -np.inf)
    state[0] = 0
    before = np.empty((chunks, longest))
    for c in range(chunks):
        before[c] = state
        state = add.reduce(state[:, None] + held[c, :, ::-1][:, :longest], axis=0)
    forward = add.reduce(before[:, :, None] + held[:, :, longest:], axis=1).ravel()[:size]
    if every:
        return float(forward[-1]), np.zeros(0, np.int32)
    reached = np.full((size, longest), -np.inf)
    for length in range(1, min(longest, size) + 1):
        reached[length:, length - 1] = forward[: size - length]
        reached[length - 1, length - 1] = 0
    reached += edge[:size]
    back = longest - np.argmax(reached[:, ::-1], axis=1)  # length of the last piece; ties to the longest
    # Trace every chunk from each place where the path may cross its end.
    low = np.arange(chunks) * CHUNK
    last = np.minimum(low + CHUNK, size) - 1
    start = last[:, None] - np.arange(longest)
    left = start.copy()
    while (inside := left >= low[:, None]).any():
        left[inside] -= back[left[inside]]
    crossing = np.empty(chunks, np.int64)
    now = size - 1
    for c in range(chunks - 1, -1, -1):
        crossing[c] = now
        if now >= low[c]:
            now = left[c, last[c] - now]
    ends = np.zeros(size, bool)
    while (inside := crossing >= low).any():
        ends[crossing[inside]] = True
        crossing[inside] -= back[crossing[inside]]
    at = np.flatnonzero(ends)
    return float(forward[-1]), via[at, back[at] - 1]
