"""Corpus operators against brute force, round trips and planted cases, on small
invented texts with nulls, empty texts, ties and repeated rows."""

from __future__ import annotations

import os
import random
import zlib

import corpus_pipeline
import numpy as np
import pytest
from cardwatch.llm import hash_index, repeats, simhash, source_mix, token_planes
from cardwatch.llm.decontaminate import find_benchmark_copies
from cardwatch.llm.language import fit_language_model, language_of
from cardwatch.llm.toxicity import fit_toxicity, toxicity_of
from cardwatch.llm.url_rules import judge_urls
from cardwatch.llm.warc import derive_records, plain_text
from cardwatch.operators.graph import connected_components

DOCS = "doc_id long, text string"


def _words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(n))


def test_token_planes_round_trip(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's  Ünï code 42!", None, "", "<|endoftext|> The END.", "The END. <|ENDOFTEXT|>", _words(300, 1)]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], DOCS)
    token_planes.write_token_planes(docs, str(tmp_path / "t"), path, block_ids=64)
    got = token_planes.document_checksums(token_planes.read_documents(spark, str(tmp_path / "t"))).orderBy("doc_id").collect()
    encoder, start, expected = tokenizers.Tokenizer.from_file(path), 0, []
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i * 3, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected


def test_near_duplicates_match_brute_force(spark):
    base = _words(200, 2)
    texts = [base, base + " end", base.upper(), None, " ", "one two", _words(200, 3), base.replace(" ", "\n", 5)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}


def test_links_of_a_bucket_connect_all_near_pairs():
    pick = np.random.default_rng(3)
    prints = np.uint64(1) << pick.integers(0, 64, 300).astype(np.uint64) | (np.uint64(1) << pick.integers(0, 20, 300).astype(np.uint64))
    links = simhash.spanning_links(prints, 2)
    assert all((int(prints[a]) ^ int(prints[b])).bit_count() <= 2 for a, b in links)
    group = list(range(300))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    assert all(group[i] == group[j] for i in range(300) for j in range(i) if (int(prints[i]) ^ int(prints[j])).bit_count() <= 2)


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(21)}, 40: 40, 50: 40}


@pytest.mark.parametrize("shard_runs", [15_000, 3])
def test_repeats_match_brute_force(spark, shard_runs):
    line = _words(30, 4)
    texts = [_words(40, 5) + line + _words(40, 6), _words(9, 7) + line, "x" + line + "y", None, "", "ab" * 200, "é" * 90, line[:99]]
    texts += [_words(5, i) + line[:110] + _words(5, i + 99) for i in range(10)]
    got = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS), shard_runs=shard_runs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert got[i]["n_removed"] == sum(gone)


def test_mix_meets_targets(spark):
    rows = [(i, _words(i % 90, i), [None, "a", "b", "c"][min(i % 7, 3)]) for i in range(400)] + [(900, None, "a"), (901, "", "new")]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    got = source_mix.mix_report(docs, block_words=64).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    for _, own in got.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1
    mixed = source_mix.mixed_documents(docs, block_words=64)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == got["taken"].sum()


def test_benchmark_copies_with_edits(spark):
    item = _words(40, 8)
    edited = item.split()
    edited[5:6], edited[20] = ["new", "words"], "other"
    texts = [_words(300, 9) + " " + item.upper(), " ".join(edited), _words(400, 10), None, ""]
    items = spark.createDataFrame([(1, item), (2, None), (3, "a b")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_benchmark_copies(spark.createDataFrame(list(enumerate(texts)), DOCS), items).collect()}
    assert got.keys() == {(0, 1), (1, 1)} and got[0, 1] == 1 and 0.8 < got[1, 1] < 1


def test_benchmark_copy_split_by_a_long_insertion(spark):
    item, other = _words(40, 11).split(), _words(400, 12).split()
    split = other[:100] + item[:20] + other[100:126] + item[20:] + other[126:]
    docs = spark.createDataFrame([(0, " ".join(split)), (1, " ".join(other))], DOCS)
    got = find_benchmark_copies(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["similarity"]) for r in got] == [(0, pytest.approx((80 - 26) / 80))]


def test_benchmark_items_of_few_words_and_without_spaces(spark):
    texts = ["什么动物会飞?", "我问你:什么动物会飞?鸟。", "Is it Blue  whale, then?", "a whale is blue", "猫", None, ""]
    items = [(1, texts[0]), (2, "blue whale"), (3, "猫"), (4, "?"), (5, "Blue Whale!"), (6, "then")]
    got = find_benchmark_copies(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r)[:3] for r in got} == {(0, 1, 1), (1, 1, 1), (2, 2, 1), (2, 5, 1), (2, 6, 1), (4, 3, 1)}
    assert {tuple(r)[3:] for r in got if r["item_id"] == 2} == {(2, 4)}


def test_languages_and_mixtures(spark):
    own = {"x": "lorem dolor amet sit", "y": "zukk prakk wrukt kzz"}
    rows = [(i, " ".join(random.Random(i).choices(own[k].split(), k=60)), k) for i, k in enumerate("xy" * 20)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    asked = spark.createDataFrame([(0, "amet dolor"), (1, "prakk zukk"), (2, None), (3, "12 !"), (4, "dolor amet " * 30 + "wrukt zukk " * 20)], DOCS)
    got = [r["p"] for r in asked.select("doc_id", language_of(asked, "text", fit_language_model(docs)).alias("p")).orderBy("doc_id").collect()]
    assert [p["lang_pred"] for p in got] == ["x", "y", "und", "und", "x"]
    assert got[4]["languages"] == ["x", "y"] and got[4]["proportions"][0] == pytest.approx(0.6, abs=0.05)


def test_toxicity_learns_a_pair_of_terms(spark):
    # Made-up labels: only the two words together are toxic.
    rows = [(i, _words(8, i) + " red" * (i % 2) + " sky" * (i // 2 % 2), int(i % 4 == 3)) for i in range(800)]
    docs = spark.createDataFrame(rows, DOCS + ", toxic int")
    asked = spark.createDataFrame([(0, "red thing"), (1, "sky thing"), (2, "red sky"), (3, None), (4, "")], DOCS)
    got = [r[0] for r in asked.orderBy("doc_id").select(toxicity_of(asked, "text", fit_toxicity(docs))).collect()]
    assert [s >= 0.5 for s in got] == [False, False, True, False, False]


def test_toxicity_learns_terms_that_tell_nothing_alone(spark):
    # Made-up labels: toxic are texts with both words or neither.
    rows = [(i, _words(8, i) + " red" * (i % 2) + " sky" * (i // 2 % 2), int(i % 4 in (0, 3))) for i in range(2000)]
    docs = spark.createDataFrame(rows, DOCS + ", toxic int")
    asked = spark.createDataFrame([(0, "red thing"), (1, "sky thing"), (2, "red sky"), (3, "thing")], DOCS)
    got = [r[0] for r in asked.orderBy("doc_id").select(toxicity_of(asked, "text", fit_toxicity(docs))).collect()]
    assert [s >= 0.5 for s in got] == [False, False, True, True]


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("net", "", "block")], "host string, path string, verdict string")
    urls = ["http://A.com/xy?q", "http://b.a.com/y", "https://c.net", "http://bada.com/x", "nothing", None, "http://com"]
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert got == {0: ("a.com/x", "block"), 1: ("com/", "allow"), 2: ("net", "block"), 3: ("com/", "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_web_records(spark):
    page = "<title>A &amp; B</title><p>One<br>two <a href='/x'>x</a><script>no()</script>"
    assert plain_text(page) == "A & B\nOne\ntwo x"
    rows = derive_records(spark.createDataFrame([(1, "http://h/", page), (None, None, None)], "page_id long, url string, html string")).collect()
    own = {r["record_type"]: r for r in rows if r["page_id"] == 1}
    assert len(rows) == 4 and own["metadata"]["refers_to"] == own["conversion"]["refers_to"]
    assert b"outlink: http://h/x\r\n" in bytes(own["metadata"]["record"])


@pytest.mark.parametrize("rest", ["<body class=x><p>One</p>two", "<p>One</p>two", "One<br>two", "</head><body>One<p>two", "</head>One<p>two</head>"])
def test_text_after_a_head_with_or_without_end_tag(rest):
    head = "<html><head><meta content='a > b'>\n<title>T</title><!-- <p> --><script>w('<body>')</script><link rel=x />"
    assert plain_text(head + rest) == "One\ntwo"


def test_web_records_carry_over_what_the_response_has(spark):
    # Made-up responses: one with its own id, date, headers and digest, one without.
    rows = [(1, "http://h/", "<p>x", "<urn:uuid:1>", "2024-05-06T07:08:09Z", "HTTP/1.1 200 OK\r\nServer: a\r\n b\r\n\r\n", "sha1:ABC"), (2, "http://h/", "<p>x", None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_id string, date string, headers string, payload_digest string")
    got = {(r["page_id"], r["record_type"]): r for r in derive_records(pages).collect()}
    for kind in ("metadata", "conversion"):
        own, record = got[1, kind], bytes(got[1, kind]["record"])
        assert own["refers_to"] == "<urn:uuid:1>" and own["source_digest"] == "sha1:ABC"
        assert b"WARC-Refers-To: <urn:uuid:1>\r\n" in record and b"WARC-Date: 2024-05-06T07:08:09Z\r\n" in record
    assert b"source-header: HTTP/1.1 200 OK\r\nsource-header: Server: a b\r\n" in bytes(got[1, "metadata"]["record"])
    plain = {r["record_type"]: r for r in derive_records(pages.select("page_id", "url", "html")).where("page_id = 2").collect()}
    assert all(plain[kind] == got[2, kind] for kind in plain) and b"WARC-Date: 1970" in bytes(plain["metadata"]["record"])


def test_pipeline_keeps_clean_documents_without_an_id(spark, tmp_path):
    a, b, c, item = _words(200, 20), _words(200, 21), _words(200, 22), _words(40, 23)
    rows = [(5, a), (7, a + " end"), (None, a), (None, b), (None, b), (None, b.upper()), (None, c + " " + item), (8, _words(200, 24) + item), (9, c[:300])]
    docs = spark.createDataFrame(rows, DOCS)
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    got = [(r["doc_id"], r["text"].lower()) for r in single.collect()]
    assert sorted(got, key=str) == sorted([(5, a), (None, b), rows[6], rows[7], rows[8]], key=str)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_copies(spark, single, str(tmp_path)).collect()
    assert sorted(((r["doc_id"], r["text"].lower()) for r in clean), key=str) == sorted([(5, a), (None, b), rows[8]], key=str)


def test_pipeline_with_clashing_columns(spark, tmp_path):
    item = _words(40, 30)
    clashing = ["copy", "key", "row", "stand_in", "mix_doc", "mix_takes", "text_hash", "number", "own_id", "n"]
    docs = spark.createDataFrame([(i, _words(100, i) + item * (i == 3), "a", *clashing) for i in [*range(8), None]], DOCS + ", source string, " + ", ".join(f"{c} string" for c in clashing))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)) if stage is not corpus_pipeline.keep_identified_languages else docs
    rows = docs.collect()
    assert {r["doc_id"] for r in rows} == {*range(8), None} - {3}
    assert all([r[c] for c in clashing] == clashing for r in rows)


def test_token_planes_of_documents_longer_than_blocks(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, _words(n, i)) for i, n in enumerate([3, 900, 0, 1, 400])], DOCS)
    token_planes.write_token_planes(docs, str(tmp_path / "t"), path, block_ids=50)
    got = token_planes.read_documents(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    encoder = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == [[*encoder.encode(r["text"]).ids, 1] for r in docs.orderBy("doc_id").collect()]


def test_nearest_vectors_recall(spark):
    pick = np.random.default_rng(1)
    x = pick.normal(size=(600, 16)) + 3 * pick.normal(size=(6, 16))[pick.integers(0, 6, 600)]
    x[1] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = hash_index.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for i in range(0, 600, 20):
        near = units @ units[i]
        near[i] = -2
        own = got[got["query_id"] == i].sort_values("rank")
        assert len(own) == 5 and np.allclose(own["score"], near[own["vec_id"]])
        hits += len({*np.argsort(-near)[:5]} & {*own["vec_id"]})
    assert set(got["query_id"]) == set(range(0, 600, 20)) and hits >= 0.9 * 150
