"""Corpus operators on small made-up rows: brute force, round trips and odd rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellscope.llm import (
    byte_bpe, components, license_scan, line_dedup, packing, pii, quality_model, repetition, simhash, vector_search,
)

SPACE = "[^\x20\x09-\x0d]+"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BITS = "abc ABC é\t\n  '  's're12²_-...日本😀\x85\x1c\0 the ing  ==== <|endoftext|>".split("/")[0]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scrambled(n, seed=1):
    draw = random.Random(seed)
    parts = re.findall(r"[a-z]+|.", BITS, re.S)
    return ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(n)]


def odd_rows(spark, texts):
    """Texts with null, empty and long ones, repeated ids and columns with clashing names."""
    rows = [(i, t, "x", 0) for i, t in enumerate([None, "", *texts])]
    rows += [rows[-1], (None, "no id", None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, band int")


def test_bpe_equals_merging_and_decodes(spark):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as f:
        known = byte_bpe.read_ranks(f.read())
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
    df = odd_rows(spark, [*scrambled(400), "a" * 30_000, " " * 5000 + "x"])
    rows = byte_bpe.decode(byte_bpe.encode(df, ranks), ranks).collect()
    assert len(rows) == df.count()
    for row in rows:
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_packing_keeps_every_token_once(spark):
    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [*scrambled(200, 2), "one two three " * 900]
    df = spark.createDataFrame([*enumerate([None, *texts])], "doc_id long, text string")
    rows = packing.pack(df.coalesce(1), path).collect()
    for i, text in enumerate([None, *texts]):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= packing.WINDOW
    assert len(by) <= -(-sum(r.length for r in rows) // packing.WINDOW) + 1


def test_placement_is_best_fit_decreasing():
    lengths = np.random.default_rng(3).integers(1, 11, 500)
    rooms = []
    for n in sorted(lengths.tolist(), reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting)[1]] -= n
        else:
            rooms.append(10 - n)
    assert packing.place(lengths, 10)[2] == len(rooms)


def test_repetition_equals_brute_force(spark):
    draw = random.Random(3)
    parts = ["a", "b", "a b a b a b a b a b", "c d", "é", "#", "x y\n", "\t"]
    texts = [" ".join(draw.choices(parts, k=k)) for k in (1, 5, 20, 20, 50, 50)]
    df = odd_rows(spark, [*texts, "p q r s t u v w\n" * 30])
    for row in repetition.apply_quality_rules(df).collect():
        text = row.text or ""
        words = re.findall(SPACE, text)
        n = len(words)
        windows = [tuple(words[i : i + 8]) for i in range(n - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(SPACE, line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (n, sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (n < 20 or 100 * len(repeated) > 30 * n)
        assert not (row.kept and row.base_failed)


def naive_fingerprint(text):
    words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(8)
    base = [draw.choices("alpha Beta gamma delta eps zeta eta theta".split(), k=60) for _ in range(6)]
    texts = []
    for words in base:
        for _ in range(12):
            texts.append(" ".join([*words[: draw.randint(50, 60)], draw.choice(["", "x", "y z"])]))
    df = odd_rows(spark, texts)
    rows = simhash.near_duplicates(df).collect()
    assert len(rows) == df.count()
    prints = [naive_fingerprint(t) for t in [None, "", *texts]]
    near = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4]
    roots = components.smallest_linked(*np.array(near).T, len(prints))
    for row in rows:
        if row.doc_id is not None:
            assert row.fingerprint % 2**64 == prints[row.doc_id]
            assert row.component_id == roots[row.doc_id]


def test_one_row_of_each_group_stays(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(1, one), (1, one), (1, one.upper()), (2, one), (1, two), (None, two), (None, "no id"), (None, "no id"), (3, "alone")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text.lower()) for r in simhash.one_of_each_group(df).collect()]
    assert sorted(got, key=str) == sorted([(1, one), (1, two), (None, "no id"), (3, "alone")], key=str)


def test_bk_trees_join_what_all_pairs_join():
    draw = np.random.default_rng(1)
    prints = np.unique([int(b) ^ sum(1 << int(i) for i in set(draw.integers(0, 64, draw.integers(0, 7))))
                        for b in draw.integers(0, 2**63, 30) for _ in range(30)]).astype(np.uint64)
    draw.shuffle(prints)
    one, two = simhash.join_shards(np.zeros(len(prints), np.int64), prints, 4)
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    joined = components.smallest_linked(*(np.array([place[int(x)] for x in s], int) for s in (one, two)), len(prints))
    pairs = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    assert np.array_equal(joined, components.smallest_linked(*pairs, len(prints)))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [[float(x) for x in draw.normal(size=6).round(1)] for _ in range(300)]
    vectors[7] = vectors[8]
    rows = [*enumerate(vectors), (300, None), (301, [1.0, None, 0.0]), (302, [float("nan")] * 6), (400, [1.0, 2.0]), (None, vectors[0])]
    rows += [(500, []), (550, [])]
    df = spark.createDataFrame([*rows, rows[5]], "vec_id long, embedding array<float>")
    got = vector_search.top_k(df, F.col("vec_id") % 50 == 0, k=10, block_vectors=70, block_queries=3).collect()
    whole = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(int)
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        want = sorted(((-int(s), i) for i, s in enumerate(scores) if i != q))[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert mine == [(k + 1, i, -s) for k, (s, i) in enumerate(want)]
    assert [(r.query_id, r.vec_id, r.score) for r in got if r.query_id >= 300] == [(500, 550, 0), (550, 500, 0)]
    assert {r.query_id for r in got} == {*range(0, 300, 50), 500, 550}


@pytest.mark.parametrize(
    "text, spans",
    [  # All of this personal data is made up.
        ("a.b@c.org_x@d.net, x@y", "email:0:9,email:9:17"),
        ("at 10.0.0.255 or 10.0.0.256 v1.2.3", "ip:3:13"),
        ("4111 1111-1111 1111 and 4111111111111112", "card:0:19"),
        ("call +44 (20) 7946-0958. or +12", "phone:5:23"),
        ("IBAN GB82 WEST 1234 5698 7654 32 OK", "iban:5:32"),
        ("password: 0123456789abcdef0123456789abcdef", "secret:10:42"),
        ("commit 0123456789abcdef0123456789abcdef", ""),
        ("é😀 q@r.de", "email:3:9"),
    ],
)
def test_private_data_spans(text, spans):
    assert ",".join(f"{k}:{a}:{b}" for k, a, b, _ in pii.find_spans(text)) == spans


def test_redaction_of_odd_rows(spark):
    df = odd_rows(spark, ["mail q@r.de now", "1" * 50_000 + "@" * 20_000])
    got = {r.doc_id: r.text for r in pii.redact(df).collect()}
    assert got[0] is None and got[1] == "" and got[2] == "mail <EMAIL> now"
    assert pii.find_private_data(df).where("text IS NULL AND size(spans) = 0").count() == 2


def test_boilerplate_is_judged_within_its_site(spark):
    pages = [(i, "a", f"Home\n page {i}\n\n Home \nend") for i in range(20)] + [(90, "b", "Home\nb"), (91, None, "Home"), (92, "a", None)]
    pages += [(100 + i, "c", "one page\ncopied") for i in range(30)] + [(200 + i, "c", f"other {i}") for i in range(30)]
    df = spark.createDataFrame(pages, "page_id int, host string, text string")
    got = {r.page_id: (r.text, r.n_dropped_lines) for r in line_dedup.drop_boilerplate(df, "host").collect()}
    assert got[3] == (" page 3\n", 3)
    assert got[90] == ("Home\nb", 0) and got[91] == ("Home", 0) and got[92] == (None, 0)
    assert got[100] == ("", 2)


def test_boilerplate_equals_brute_force(spark):
    draw = random.Random(9)
    lines = ["", " \t", "home", " home\t", "about", "é 😀", *(f"line {i}" for i in range(30))]
    weights = [3, 1, 9, 2, 6, 2, *[1] * 30]
    pages = [
        (i, draw.choice(["a"] * 6 + ["b", "c", None]), draw.choice([None, 1]), "\n".join(draw.choices(lines, weights, k=draw.randint(0, 9))), 5)
        for i in range(800)
    ]
    pages += [(900, "a", 1, None, 5), pages[3], (None, "b", None, "home\nx", 5)]
    df = spark.createDataFrame(pages, "page_id int, site string, lines int, text string, n_dropped_lines int")
    own = {}
    for _, site, _, text, _ in pages:
        if site is not None and text is not None:
            own.setdefault(site, []).append({r.strip() for r in text.split("\n")})

    def common(site, line):
        n = sum(line.strip() in page for page in own.get(site, []))
        return bool(line.strip()) and n >= 3 and n > 0.2 * len(own[site])

    want = []
    for page_id, site, mark, text, _ in pages:
        rows = None if text is None else text.split("\n")
        kept = rows and [r for r in rows if site is None or not common(site, r)]
        want.append((page_id, site, mark, rows and "\n".join(kept), len(rows or []) - len(kept or [])))
    got = line_dedup.drop_boilerplate(df, "site", max_share=0.2).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_pages_of_one_template_lose_its_lines(spark):
    menu = "\n".join(f"menu entry {i}" for i in range(40))
    df = spark.createDataFrame([(i, "a", f"{menu}\nstory {i}") for i in range(60)], "page_id int, host string, text string")
    got = {r.page_id: r.text for r in line_dedup.drop_boilerplate(df, "host").collect()}
    assert got == {i: f"story {i}" for i in range(60)}


def test_near_copies_can_count_as_one_page(spark):
    draw = random.Random(5)
    article = [" ".join("".join(draw.choices("etaoinshrdlu", k=6)) for _ in range(40)) for _ in range(12)]
    pages = [(i, "a", "\n".join(["Home", *article, f"copy {i}"])) for i in range(30)]
    pages += [(100 + i, "a", f"Home\n{' '.join(draw.choices(article[0].split(), k=9))} {i}") for i in range(30)]
    df = spark.createDataFrame(pages, "page_id int, host string, text string")
    got = {r.page_id: r.text for r in line_dedup.drop_boilerplate(df, "host", near_copies_once=True).collect()}
    assert got == {i: text.removeprefix("Home\n") for i, _, text in pages}


def test_page_text(spark):
    html = "<style>p{}</style><p>One &amp; <b>two</b></p><!-- x --><ul><li>three</li></ul><script>a('</p>')</script>"
    row = spark.createDataFrame([(html, "https://www.Ex.org/a")], "h string, u string").select(
        line_dedup.page_text(F.col("h")), line_dedup.host_of(F.col("u"))
    )
    assert tuple(row.first()) == ("One & two\nthree", "ex.org")


def test_license_notices_are_found_in_any_place(spark):
    filler = " ".join(f"w{i}" for i in range(97))
    notices = [(name, n) for name, all_ in license_scan.TEMPLATES.items() for n in all_]
    texts = [f"{filler[: 3 * i]} {notice.upper()} {filler}" for i, (_, notice) in enumerate(notices)]
    df = odd_rows(spark, [*texts, filler, "released under the license"])
    got = {(r.doc_id, r.license) for r in license_scan.find_licenses(df, license_scan.template_table(spark)).collect()}
    assert got == {(i + 2, name) for i, (name, _) in enumerate(notices)}


def test_short_notices_are_found_in_any_surroundings(spark):
    draw = random.Random(6)
    words = "this for to please team you tables added reads small".split()
    notice = "Licensed under the MIT License."
    texts = ["Tables added added reads small. " + notice + " This for to please team you."]
    for i in range(1000):
        texts.append(" ".join([*draw.choices(words, k=5 + i % 2), notice, *draw.choices(words, k=6)]))
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = license_scan.find_licenses(df, license_scan.template_table(spark)).where("license = 'MIT'")
    assert got.count() == len(texts)


def test_similar_licenses_are_told_apart(spark):
    draw = random.Random(7)
    words = "this for to please team you tables added reads small".split()
    names = ["AGPL-3.0", "LGPL-3.0", "LGPL-2.1", "LGPL-2.0", "GPL-3.0", "GPL-2.0"]
    texts = []
    for i in range(1200):
        notice = license_scan.TEMPLATES[names[i % 6]][-1]
        texts.append(" ".join([*draw.choices(words, k=draw.randint(0, 9)), notice, *draw.choices(words, k=6)]))
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = license_scan.find_licenses(df, license_scan.template_table(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, names[i % 6]) for i in range(len(texts))]


def test_license_tags(spark):
    tag = "SPDX-License-Identifier:"
    texts = {
        f"// {tag} MIT\nint x;": {("MIT", 0)},
        f"a b {tag} (gpl-2.0-only WITH Classpath-exception-2.0 OR Apache-2.0) AND Zlib. c": {("GPL-2.0", 2), ("Apache-2.0", 2), ("Zlib", 2)},
        f"{tag} BSD-3-Clause */ one {tag} ISC": {("BSD", 0), ("ISC", 7)},
        f"Write {tag} <id>": set(),
    }
    df = odd_rows(spark, [*texts])
    got = license_scan.find_licenses(df, license_scan.template_table(spark)).collect()
    want = {(i + 2, *found) for i, all_ in enumerate(texts.values()) for found in all_}
    assert {(r.doc_id, r.license, r.word_position) for r in got} == want and len(got) == len(want)


def test_quality_model_on_held_out_rows(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(500)]
    good = [" ".join(draw.choices(words, k=80)) + "." for _ in range(300)]
    bad = [" ".join([draw.choice(words)] * 40) + " $$$ %%%" for _ in range(300)]
    df = spark.createDataFrame([*enumerate(good + bad)], "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    model = quality_model.fit_on(df, labels.where(~quality_model.held_out(F.col("doc_id"))))
    scored = quality_model.score(df, model).where(quality_model.held_out(F.col("doc_id"))).collect()
    assert {r.doc_id for r in scored} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1}
    assert np.mean([(r.score >= 0.5) == (r.doc_id < 300) for r in scored]) > 0.97
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd_rows(spark, []), model).collect())
    assert quality_model.fit(np.zeros((0, 15)), np.zeros(0)).scores(np.zeros((2, 15))).tolist() == [0.5, 0.5]


def test_empty_tables(spark):
    empty = odd_rows(spark, []).where("false")
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    for df in (
        byte_bpe.encode(empty, ranks), packing.pack(empty, tokenizer("byte_bpe_50k.json")), pii.redact(empty),
        repetition.apply_quality_rules(empty), simhash.near_duplicates(empty), line_dedup.drop_boilerplate(empty, "source"),
        license_scan.find_licenses(empty, license_scan.template_table(spark)),
        vector_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") > 0),
    ):
        assert df.count() == 0
