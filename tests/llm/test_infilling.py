"""Infilling against a plain version that matches the units one by one."""

import hashlib
import re

import numpy as np

from epiframe.llm.infilling import WaveletMatrix, document_infilling, fill_in_middle, original_text
from epiframe.llm.frames import read_table

# Texts made up for the test.
TEXTS = ["", None, "a", "word", "two words", "  \n\t ", "ñandú über 日本語 🎉!", "a<P>b", "x<S", "<M>", "<", "ab<", "P>",
         "no-break 12 words, e.g. don't", "longword" * 5000, "é" * 300, "a b " * 40000]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plain_version(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_ranks_count_symbols():
    symbols = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix = WaveletMatrix(symbols)
    at = np.arange(1001)
    for s in range(4):
        assert matrix.rank(s, at).tolist() == [0, *np.cumsum(symbols == s).tolist()]


def test_same_rows_as_the_plain_version(spark):
    data = [(i, t, "mine") for i, t in enumerate(TEXTS * 12)] + [(5, "twice", "x"), (5, "twice", "x")]
    df = spark.createDataFrame(data, "doc_id long, text string, form string")
    rows = fill_in_middle(df, keep=["doc_id", "text", "form"]).withColumn("again", original_text()).collect()
    assert len(rows) == len(data)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain_version(r.doc_id, r.text)
        assert r.again == (r.text or "")
    assert fill_in_middle(df.limit(0)).count() == 0
    assert fill_in_middle(spark.createDataFrame([(None, "some text")], df.schema[:2])).count() == 1


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    rows = document_infilling(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, before, inside, output = _plain_version(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, before, inside, _digest(output), _digest(texts[r.doc_id] or ""))
