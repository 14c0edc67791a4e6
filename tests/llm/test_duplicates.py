"""Near-duplicates, repeated lines and benchmark items on small made-up texts."""

import re
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from epiframe.llm.contamination import find_items, without_items
from epiframe.llm.frames import read_table
from epiframe.llm.near_duplicates import MISSED, REGISTERS, _pairs, near_duplicate_groups
from epiframe.llm.repeated_lines import (_bit_tables, _in_table, document_lines, repeated_lines, set_parts,
                                          without_repeated_lines)

WORDS = [f"w{i}" for i in range(40)]
LONG = " ".join(WORDS)


def test_groups_of_odd_rows(spark):
    rows = [(5, LONG), (2, LONG.upper()), (9, LONG + " more"), (7, "short text"), (8, None), (6, ""), (7, "short text")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept)
             for r in near_duplicate_groups(df, size=3, percent=85).collect()}
    assert found == {(5, 38, 2, False), (2, 38, 2, True), (9, 39, 2, False), (7, 1, 7, True),
                     (8, 0, 8, True), (6, 0, 6, True)}


@pytest.mark.parametrize("percent", [80, 85])
def test_pairs_at_the_threshold_are_rarely_dropped(percent):
    missed = 0.0
    for same in range(REGISTERS + 1):
        sketch = np.full((2, REGISTERS), 1000, np.uint16)
        sketch[0, same::2] += 1
        sketch[1, same + 1 :: 2] += 1
        pair = pa.table({"bucket": [1, 1], "block": [0, 0], "mixed": [False, False], "n_shingles": [500, 500],
                         "registers": [row.tobytes() for row in sketch], "part": [b"a", b"b"]})
        if not sum(len(left) for left, _, _ in _pairs(pair, percent)):
            share = percent / 100
            missed += comb(REGISTERS, same) * share**same * (1 - share) ** (REGISTERS - same)
    assert 0 < missed <= MISSED


def test_later_lines_go(spark):
    rows = [(1, LONG + "\nfew words"), (2, "few words\n" + LONG + " more\nquite another line with words"), (3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert [(r.doc_id, r.removed) for r in repeated_lines(df).collect()] == [(2, [0, 1])]


def test_short_lines_go(spark):
    rows = [(1, "one\na b c d\n没有空格的一行文字"), (2, "one two\nOne\n\na b c d e\n没有空格的一行文字\na b c")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert [(r.doc_id, r.removed) for r in repeated_lines(df).collect()] == [(2, [1, 3, 4])]


@pytest.mark.parametrize("percent", [80, 95])
def test_only_alike_sets_share_parts(percent):
    rng, sets = np.random.default_rng(3), []
    for one in range(4, 400):  # made-up words; each pair has as few in common as alike sets can
        other = min(one + one % 5, one * 100 // percent)
        common = -(-percent * (one + other) // (100 + percent))
        words = rng.integers(0, 1 << 63, one + other - common, dtype=np.uint64)
        sets += [words[:one], words[one - common :]] if one + other > 2 * common else []
    joined = np.concatenate(sets)
    parts, owner = set_parts(joined, (joined % np.uint64(9)).astype(np.int64) + 1, np.array([len(s) for s in sets]), percent)
    holders = {}
    for part, number in zip(parts.tolist(), owner.tolist(), strict=True):
        holders.setdefault(part, set()).add(number)
    assert {tuple(sorted(h)) for h in holders.values() if len(h) > 1} == {(i, i + 1) for i in range(0, len(sets), 2)}


def test_few_keys_take_a_small_table(spark):
    keys = [-(1 << 63), -5, 0, 7, 1 << 40]
    marked = spark.createDataFrame([(k, k != 7) for k in keys], "key long, mark boolean")
    table, = _bit_tables(marked, "mark")
    assert table.nbytes <= 64
    assert _in_table(table, np.array(keys)).tolist() == [True, True, True, False, True]
    assert not _bit_tables(marked.limit(0), "mark")[0].any()


def test_exact_copies_leave_whole(spark):
    text = f"Title\n{LONG}\n\ntwo words\nThe end."
    df = spark.createDataFrame([(1, text), (2, text), (3, text + "\nnew"), (4, "")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text.strip()) for r in without_repeated_lines(df).collect()) == [
        (1, text), (3, "new"), (4, "")]


def test_item_in_a_long_text(spark):
    filler = " ".join(f"f{i}" for i in range(3000))
    docs = spark.createDataFrame([(1, f"{filler} {LONG} {filler}"), (2, filler), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(10, LONG), (11, None), (12, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_items(docs, items, ["doc_id"]).collect()] == [(1, 10)]
    assert sorted(r.doc_id for r in without_items(docs, items).collect()) == [2, 3]


def test_short_items_in_a_long_text(spark):
    short = {n: " ".join(f"i{n}x{k}" for k in range(1 + n % 12)) for n in range(240)}
    short[240] = "again and " * 60
    filler = " ".join(f"f{i}" for i in range(40))
    docs = spark.createDataFrame([(1, filler.join(f" {text} " for text in short.values())), (2, filler),
                                  (3, "i3x0 i3x1 i3x2 and i3x3"), (4, "i3x0")], "doc_id long, text string")
    items = spark.createDataFrame(list(short.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(docs, items, ["doc_id"]).collect()}
    assert found == {(1, n) for n in short}


def test_repeated_lines_of_all_documents(spark, sf001):
    documents = read_table(spark, sf001, "documents").orderBy("doc_id").collect()
    holders, sizes, expected = {}, [], {}
    for r in documents:
        for number, line in enumerate((r.text or "").split("\n")):
            found = set(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), line)))
            common = Counter(i for word in found for i in holders.get(word, ()))
            if any(100 * n >= 80 * (len(found) + sizes[i] - n) for i, n in common.items()):
                expected.setdefault(r.doc_id, []).append(number)
            for word in found:
                holders.setdefault(word, []).append(len(sizes))
            sizes.append(len(found))
    assert len(expected) > 100
    assert {r.doc_id: r.removed for r in document_lines(spark, sf001).collect()} == expected
