"""The corpus jobs as they are run, on small folders, against plain recalculations of every digest."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cellscope.llm import line_dedup, packing, queries, repetition, suffix_dedup
from cellscope.llm.byte_bpe import read_ranks

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD = re.compile("[^\x20\x09-\x0d]+")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: null, empty, long, copied, repeating lines and sharing a passage."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij é", k=draw.randint(1, 9))).strip() or "x" for _ in range(400)]
    passage = " ".join(draw.choices(words, k=70))
    texts = [None, "", " \n\t ", "a.b@example.org, 10.1.2.3", "same line\n" * 12, "word " * 5000]
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    texts += [f"{draw.choice(words)} {passage} {draw.choice(words)}" for _ in range(5)] + [texts[9]] * 4
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "site", len(text or "")) for i, text in corpus.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{path}/documents.parquet")
    return path


def test_token_ids(spark, folder, corpus):
    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(f.read()), special_tokens={})
    want = {}
    for i, text in corpus.items():
        ids = plain.encode_ordinary(text or "")
        want[i] = (len(ids), sha(" ".join(map(str, ids))), sha(text or ""))
    assert {r[0]: tuple(r)[1:] for r in queries.token_ids(spark, folder).collect()} == want


def test_quality_rules(spark, folder, corpus):
    got = {r.doc_id: r for r in queries.quality_rules(spark, folder).collect()}
    assert set(got) == set(corpus)
    for i, text in corpus.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
        often = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 1000 else set(windows)
        repeated = {at + k for at, w in enumerate(windows) if w in often for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_repeated_passages(spark, folder, corpus):
    starts = {}
    data = {i: (text or "").encode() for i, text in corpus.items()}
    for whole in data.values():
        for at in range(len(whole) - 199):
            starts[whole[at : at + 200]] = starts.get(whole[at : at + 200], 0) + 1
    want = {}
    for i, whole in data.items():
        cut = np.zeros(len(whole) + 1, dtype=bool)
        for at in range(len(whole) - 199):
            if starts[whole[at : at + 200]] > 1:
                cut[at : at + 200] = True
        kept = bytes(b for b, gone in zip(whole, cut) if not gone)
        spans = int((np.diff(cut.astype(int), prepend=0) == 1).sum())
        want[i] = (len(whole), len(whole) - len(kept), spans, sha(kept))
    assert {r[0]: tuple(r)[1:] for r in queries.repeated_passages(spark, folder).collect()} == want
    assert sum(n for _, n, *_ in want.values()) > 3000


def test_private_data(spark, folder, corpus):
    found = {r.doc_id: r for r in queries.private_data(spark, folder).collect()}
    assert set(found) == set(corpus)
    assert (found[3].n_email, found[3].n_ip, found[3].base_sha256) == (1, 1, sha("email:0:15,ip:17:25"))
    assert found[0].base_sha256 == found[1].base_sha256 == sha("")


@pytest.mark.parametrize("job, file, window", [("packed_sequences", "byte_bpe_50k.json", 2048), ("fewest_windows", "word_bpe_49k.json", 4096)])
def test_packed_pieces(spark, folder, corpus, job, file, window):
    plain = Tokenizer.from_file(queries.tokenizer_file(file))
    own = {}
    for r in getattr(queries, job)(spark, folder).collect():
        own.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32))
    for i, text in corpus.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        at = 0
        for start, length, crc in sorted(own.pop(i)):
            assert start == at and length <= window
            at += length
            assert crc == zlib.crc32(ids[start:at].tobytes())
        assert at == len(ids)
    assert not own


CLASHING = "doc, _doc, first, row, text2, n_words, base_failed, kept, removed, measures, site, part, lines, n_dropped_lines"


@pytest.mark.parametrize(
    "job", [repetition.apply_quality_rules, suffix_dedup.remove_repeats, lambda df: line_dedup.drop_boilerplate(df, "source")]
)
def test_columns_with_clashing_names_stay(spark, folder, job):
    plain = spark.read.parquet(f"{folder}/documents.parquet")
    names = CLASHING.split(", ")
    result = job(plain.selectExpr("*", *[f"doc_id AS {name}" for name in names]))
    assert len(set(result.columns)) == len(result.columns)
    added = set(job(plain).columns) - set(plain.columns)
    assert set(names) <= set(result.columns)
    for row in result.collect():
        assert all(row[name] == row.doc_id for name in set(names) - added)
    order = lambda df: sorted(map(str, df.select(*sorted(added), "doc_id", "text").collect()))
    assert order(result) == order(job(plain))


def test_pipeline_on_a_real_folder(spark):
    """Every stage keeps the columns, and every document that stays is packed."""
    import corpus_pipeline

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = queries.table(spark, data, "documents")
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(stage(spark, kept[-1], data).cache())
        if name != "packing":
            assert kept[-1].columns == docs.columns
            assert 0 < kept[-1].count() <= kept[-2].count()
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    assert ids(kept[-1]) == ids(kept[-2])
    assert corpus_pipeline.run(spark, data).count() == kept[-1].count()
