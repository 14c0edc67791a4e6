"""Document likelihood on small made-up texts."""

from collections import Counter
from math import isclose, log10

from epiframe.llm.likelihood import log_likelihood


def test_counts_and_base_score(spark):
    rows = [(1, "The cat the dog", "en"), (2, "the\tbird", None), (3, "the zebra", "en"), (4, None, "en"), (None, "", None)]
    found = {r.doc_id: r for r in log_likelihood(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id <= 2").collect()}
    counts = Counter("the cat the dog <end> the bird <end>".split())
    total, distinct = sum(counts.values()), len(counts)
    for key, tokens in ((1, "the cat the dog <end>"), (3, "the zebra <end>"), (4, "<end>"), (None, "<end>")):
        tokens = tokens.split()
        row = found[key]
        base = sum(log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert isclose(row.base_score, base)
        assert row.score < 0


def test_usual_spelling_is_likelier(spark):
    rows = [(1, "walking talking singing walked talked"), (2, "singed"), (3, "qzxvkj"), (4, "walking")]
    scores = {r.doc_id: r.score for r in log_likelihood(
        spark.createDataFrame(rows, "doc_id long, text string"), "doc_id = 1").collect()}
    assert scores[4] > scores[2] > scores[3]


def test_without_rows_or_training_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert log_likelihood(empty, "true").count() == 0
    alone = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    assert log_likelihood(alone, "false").first().n_known == 0
