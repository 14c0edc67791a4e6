"""Quality and toxicity scores and main texts: odd rows, and texts held out from training."""

import pyarrow as pa
import pytest

from epiframe.llm import quality, toxicity
from epiframe.llm.frames import read_table
from epiframe.llm.main_text import extract, leaf_blocks, page_texts

# Texts made up for the tests.
ODD = [(1, "some words"), (2, None), (3, ""), (3, ""), (4, "word " * 50_000)]


def test_quality_does_not_depend_on_the_texts_around(spark, sf0001):
    model = quality.fit(read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "labels"))
    alone, = quality.quality_of(model, pa.array(["word after word"]))
    beside = quality.quality_of(model, pa.array(["the last word", "word after word"]))[1]
    assert beside == pytest.approx(alone, abs=1e-9)


@pytest.mark.parametrize("module,label", [(quality, "quality"), (toxicity, "toxic")])
def test_scores_of_odd_rows_with_and_without_labels(spark, sf0001, module, label):
    documents, labels = read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "labels")
    df = spark.createDataFrame([(*row, "x") for row in ODD], "doc_id long, text string, score string")
    for known in (labels, labels.limit(0)):
        rows = module.score(df, module.fit(documents, known), ["doc_id", "score"]).collect()
        assert sorted(r.doc_id for r in rows) == [1, 2, 3, 3, 4]
        assert all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)


@pytest.mark.parametrize("job,label,share", [(quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.95)])
def test_held_out_labels(spark, data_root, job, label, share):
    tables = f"{data_root}/sf0.1"  # the smaller tables label only a few toxic texts in some languages
    known = {r.doc_id: r[label] for r in read_table(spark, tables, "labels").collect() if r[label] is not None}
    rows = [r for r in job(spark, tables).collect() if r.held_out and r.doc_id in known]
    assert len(rows) > 50 and sum(r.predicted == known[r.doc_id] for r in rows) >= share * len(rows)


@pytest.mark.parametrize("head", ["<head><title>T</title></head><body>", "<head><title>T</title><body>", "<head><title>T</title>", ""])
def test_head_may_lack_its_end_tag(head):
    blocks = leaf_blocks(f"<html>{head}<p>First &amp; last</p><p>Two</p>")
    assert [b.text for b in blocks] == ["First & last", "Two"]


@pytest.mark.parametrize("name", ["commentlist", "disqus_thread", "responses", "gdpr-consent", "sponsored", "sidebar"])
def test_blocks_beside_the_article_go(spark, name):
    long = "A sentence that goes on for quite a while, as those of articles do. " * 3
    html = f'<article><h1>Title</h1><p>{long}</p><p>{long}</p></article><div class="{name}"><p>{long} beside</p></div>'
    row, = extract(spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string"), ["page_id"]).collect()
    assert row.text == f"Title\n\n{long.strip()}\n\n{long.strip()}"


def test_pages(spark, sf0001):
    assert page_texts(spark, sf0001).where("n_chars > 0").count() > 0
