"""Segmentation against SentencePiece's own unigram search and brute force."""

import os
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from epiframe.llm.arrays import text_buffer
from epiframe.llm.encoding import count_tokens, decode, decode_batch, encode, encode_batch
from epiframe.llm.pieces import CHUNK, load_pieces, segment, text_words

# Texts made up for the test.
TEXTS = ["", None, "a", " ", "  two  spaces ", "Hello world", "line\none\n\n", "tab\tand ▁ mark", "日本語 🎉 ñandú",
         "x" * 1000, "abcdefghij" * 40, "international " * 30, "supercalifragilistic" * 20, "  \r\n\x0b"]


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


def _field(number: int, kind: int, body: bytes) -> bytes:
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    return varint(number << 3 | kind) + (varint(len(body)) if kind == 2 else b"") + body


@pytest.fixture(scope="module")
def unigram(pieces):
    """SentencePiece with the same pieces and scores, searching by unigram scores."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    proto = b""
    for i in range(model.get_piece_size()):
        kind = 2 if model.is_unknown(i) else 3 if model.is_control(i) else 6 if model.is_byte(i) else 1
        proto += _field(1, 2, _field(1, 2, model.id_to_piece(i).encode())
                        + _field(2, 5, struct.pack("<f", pieces.scores[i])) + _field(3, 0, bytes([kind])))
    trainer = _field(3, 0, b"\x01") + _field(35, 0, b"\x01")
    normalizer = _field(1, 2, b"identity") + _field(3, 0, b"\x01") + _field(4, 0, b"\x00") + _field(5, 0, b"\x01")
    return sentencepiece.SentencePieceProcessor(model_proto=proto + _field(2, 2, trainer) + _field(3, 2, normalizer))


def test_same_numbers_as_sentencepiece(pieces, unigram, spark, sf001):
    texts = [t for t in TEXTS if t and "▁" not in t]
    texts += [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(200).collect() if r.text]
    numbers, offsets = encode_batch(pieces, pa.array(texts))
    for i, text in enumerate(texts):
        assert numbers[offsets[i] : offsets[i + 1]].tolist() == unigram.encode(text), text[:80]


def test_round_trip(pieces):
    numbers, offsets = encode_batch(pieces, pa.array(TEXTS))
    assert decode_batch(pieces, numbers, offsets).to_pylist() == [t or "" for t in TEXTS]


def test_sum_over_all_segmentations(pieces):
    word = "thetionhe"
    found = text_words(pieces, pa.array([word]))
    every = segment(pieces, found.points, found.starts, found.ends, every=True)
    scores = {t.decode(errors="replace"): s for t, s in zip(pieces.texts, pieces.scores, strict=True)}

    def total(rest: str) -> float:
        return 1.0 if not rest else sum(np.exp(scores[rest[:k]]) * total(rest[k:])
                                        for k in range(1, len(rest) + 1) if rest[:k] in scores)

    assert np.isclose(every.scores[0], np.log(total(" " + word)))


def test_long_words_score_like_short_ones(pieces, monkeypatch):
    text = "abthetioningcd" * 8
    assert len(text) < CHUNK
    found = text_words(pieces, pa.array([text]))
    for every in (False, True):
        whole = segment(pieces, found.points, found.starts, found.ends, every=every)
        monkeypatch.setattr("epiframe.llm.pieces.CHUNK", 20)
        scanned = segment(pieces, found.points, found.starts, found.ends, every=every)
        monkeypatch.undo()
        assert np.allclose(whole.scores, scanned.scores)
        assert whole.numbers.tolist() == scanned.numbers.tolist()


def test_frames_keep_rows_and_other_columns(spark):
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "id int, text string, n_tokens string")
    rows = encode(df, ["id", "n_tokens"]).collect()
    assert [r.id for r in rows] == list(range(len(TEXTS)))
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in rows)
    counts = {r.id: r.n_tokens for r in count_tokens(df, ["id"]).collect()}
    assert counts == {r.id: r.n_tokens for r in rows}
    again = decode(encode(df, ["id"]), ["id"]).orderBy("id").collect()
    assert [r.text for r in again] == [t or "" for t in TEXTS]
    assert encode(df.limit(0), ["id"]).count() == 0


def test_text_buffer_of_a_slice():
    data, offsets = text_buffer(pa.array(["ab", None, "c"]).slice(1))
    assert data.tobytes() == b"c" and offsets.tolist() == [0, 0, 1]
