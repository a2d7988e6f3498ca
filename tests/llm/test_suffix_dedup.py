"""Removal of repeated passages against a search of every window."""

import random

import numpy as np

from cellscope.llm import suffix_dedup


def expected(texts, window=suffix_dedup.WINDOW):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - window + 1):
            seen[d[i : i + window]] = seen.get(d[i : i + window], 0) + 1
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = True
        out.append(bytes(np.frombuffer(d, np.uint8)[~gone]))
    return out


def made_up_texts():
    """Random words with passages that several texts share, whole, cut short or edited."""
    draw = random.Random(5)
    words = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(n))
    shared = [words(n) for n in (45, 60, 90, 300)]
    texts = [None, "", "short", "x" * 199, "x" * 200, "x" * 201, "y" * 450, shared[3], shared[3]]
    for _ in range(60):
        parts = []
        for _ in range(draw.randint(1, 4)):
            passage = draw.choice(shared)
            start = draw.randint(0, 40)
            parts += [words(draw.randint(0, 30)), passage[start : len(passage) - draw.randint(0, 40)]]
        texts.append(" ".join(parts))
    return texts


def test_removes_exactly_the_repeated_windows(spark):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(df).collect()}
    for i, kept in enumerate(expected(texts)):
        assert bytes(got[i].kept) == kept, i
        cut = sum(r.end - r.start for r in got[i].removed)
        assert cut == len((texts[i] or "").encode()) - len(kept)


def test_long_texts_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 1000)
    data = np.random.default_rng(1).integers(97, 123, 5000).astype(np.uint8).tobytes()
    import pyarrow as pa

    blocks = list(suffix_dedup._blocks(pa.array([data, b"", b"z" * 300]), np.array([1, 2, 3])))
    windows = {(k, o + i) for d, s, ks, os in blocks for size, k, o in zip(s, ks, os) for i in range(size - 199)}
    assert windows == {(1, i) for i in range(4801)} | {(3, i) for i in range(101)}


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, kept_by string")
    assert suffix_dedup.remove_repeats(empty).count() == 0
    row = (None, "word " * 20 + "".join(map(str, range(200))), "x")
    twice = suffix_dedup.remove_repeats(spark.createDataFrame([row, row], empty.schema)).collect()
    assert [bytes(r.kept) for r in twice] == [b"", b""]
