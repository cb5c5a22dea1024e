"""Filtering, search, mixing, sharding and token files over small tables."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from queuepulse.llm import jobs, mixing, quality, sharding, token_files, url_filter, vector_search
from queuepulse.llm.components import connected_components
from queuepulse.llm.url_filter import Rule

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1")]


def test_url_rules_take_the_longest_match(spark):
    cases = {
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "https://example.org?q=/es/": ("example.org", "", None, None),
        "x://b.net/c://d": ("b.net", "/c://d", None, None),
        "no scheme/es/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    rows = [(i, url, "html", 0) for i, url in enumerate(cases)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, n long")
    found = url_filter.filter_urls(pages, RULES).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        host, path, rule, verdict = cases[rows[row.page_id][1]]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0), RULES).count() == 0


def test_url_templates_learn_blocked_branches(spark):
    """Branches whose labels differ stay apart; numbered pages share a wildcard."""
    rules = [Rule("block", "a.com", "/spam/1"), Rule("allow", "a.com", "/news/1")]
    pages = spark.createDataFrame([(i, f"http://a.com/{'spam' if i % 2 else 'news'}/{i}") for i in range(10, 400)],
                                  "page_id long, url string")
    for row in url_filter.filter_urls(pages, rules).collect():
        assert row.verdict == ("block" if "/spam/" in row.path else "allow")
        assert row.template == ("/spam/*" if "/spam/" in row.path else "/news/*")


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [rng.normal(0, 1, 8).tolist() for _ in range(300)] + [[0.5] * 8] * 40
    vectors += [None, [], [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [-1e9] * 8]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, score double")
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in enumerate(vectors)
             if v and all(x is not None and np.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(v, whole[q])), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:20])]
    found = [tuple(r) for r in vector_search.top_k(table, F.col("vec_id") % 5 == 0).collect()]
    assert sorted(found) == expected
    assert vector_search.top_k(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_bounds_stop_the_search_early(monkeypatch):
    """Far candidates are never scored, and the result is still exact."""
    import pyarrow as pa

    rng = np.random.default_rng(1)
    base = np.concatenate([rng.integers(90, 100, (2000, 4)), rng.integers(-5, 5, (30000, 4))])
    largest = float((base**2).sum(axis=1).max())
    batch = pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(base))), pa.array(np.full(len(base), 4), pa.int32()), pa.array(base.tolist()),
         pa.array(np.arange(len(base)) < 10)], ["vec_id", "length", "vector", "is_query"])
    table = pa.Table.from_batches(vector_search._pivot_table(iter([batch]), base[::3000].tolist(), largest))
    queries = table.slice(0, 10).drop_columns("pivots").rename_columns(["vec_id", "length", "vector", "pivots"])
    scored, best = [], vector_search._best
    monkeypatch.setattr(vector_search, "_best", lambda *a: scored.append(1) or best(*a))
    found = vector_search.search_block(table, queries, 5, largest).to_pandas()
    assert len(scored) < 8  # of 32 slices
    products = base[:10] @ base.T
    np.fill_diagonal(products, -10**9)
    for q, rows in found.groupby("query_id"):
        assert sorted(rows.score) == sorted(np.sort(products[q])[-5:])


def test_jump_hash_moves_only_into_the_new_shard():
    keys = np.random.default_rng(2).integers(0, 2**63, 20_000).astype(np.uint64)
    before = sharding.jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 20):
        after = sharding.jump_hash(keys, shards)
        moved = after != before
        assert (after[moved] == shards - 1).all()
        assert abs(moved.mean() - 1 / shards) < 0.02
        before = after


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i // 2, "t", i, i) for i in range(500)] + [(None, None, 0, 0)] * 3,
                                 "doc_id long, text string, n long, idx long")
    found = sharding.assign_shards(rows, ["doc_id"], 4).collect()
    assert len(found) == 503 and found[0].__fields__[:4] == rows.columns
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({(r.doc_id, r.shard) for r in found}) == 251
    assert all(r.grown_shard in (r.shard, 4) for r in found)
    assert sharding.assign_shards(rows.limit(0), ["doc_id"], 4).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = spark.range(300).withColumnRenamed("id", "doc_id")
    sharding.write_shards(rows, f"{tmp_path}/out", ["doc_id"], 3, files=2)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert {(r.doc_id, r.shard) for r in back.collect()} == {
        (r.doc_id, r.shard) for r in sharding.assign_shards(rows, ["doc_id"], 3).collect()}


@pytest.mark.parametrize("top", [2, 300, 50_000, 2**40, 2**63])
def test_packed_ids_round_trip(top):
    rng = np.random.default_rng(3)
    lengths = np.append(rng.integers(1, 9000, 9), 1)
    ids = rng.integers(0, top, lengths.sum(), dtype=np.uint64)
    words, first = token_files.pack(ids, lengths)
    assert (token_files.unpack(words) == ids).all()
    cut = np.searchsorted(first, lengths[0])
    assert (token_files.unpack(words[cut:]) == ids[lengths[0]:]).all()


def test_token_files_hold_the_tokenizer_ids(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello, world", None, "", "a  b   c \n d\n\n e  ", "x\0 y z", " lead", "tab\t x \x1c y", "naïve 12 中文 text", "word " * 5000,
             "Élan, don't stop.\nNow; (so) it's über_all... ×2 a.\n\nb"]
    docs = spark.createDataFrame([(10 - i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, place long")
    token_files.write_token_files(docs, f"{tmp_path}/ids", file)
    tokenizer = Tokenizer.from_file(file)
    wanted = {10 - i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in token_files.read_token_ids(spark, f"{tmp_path}/ids").collect()} == wanted
    start = 0
    for row in token_files.read_token_index(spark, f"{tmp_path}/ids").orderBy("place").collect():
        assert (row.start, row.n_ids) == (start, len(wanted[row.doc_id]))
        start += row.n_ids
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", file)
    assert token_files.read_token_index(spark, f"{tmp_path}/none").count() == 0


def mixed(spark, sizes, weights, total, **options):
    rows = [(i, path[0], path[1], "w " * 10, 1) for i, path in enumerate(p for p, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, cut long")
    found = mixing.mix_documents(docs, [F.col("lang"), F.col("source")], weights, total, **options)
    assert found.columns == docs.columns + ["copies"]
    return Counter({k: v for k, v in ((tuple(r[:2]), r[2]) for r in found.groupBy("lang", "source").agg(
        F.sum("copies")).collect())})


def test_mixture_fills_shortages_from_siblings_first(spark):
    sizes = {("en", "a"): 100, ("en", "b"): 10, ("de", "a"): 100, (None, "c"): 100}
    weights = {("en",): 2.0}
    # A budget of 200 documents: 100 for en, of which b can only give 10 and a the other 90.
    assert mixed(spark, sizes, weights, 2000) == {("en", "a"): 90, ("en", "b"): 10, ("de", "a"): 50, (None, "c"): 50}
    # Once all of en is used up, the other languages share what is left.
    found = mixed(spark, sizes, weights, 2800)
    assert found == {("en", "a"): 100, ("en", "b"): 10, ("de", "a"): 85, (None, "c"): 85}
    twice = mixed(spark, sizes, {("de",): 98.0}, 2000, max_epochs=2)
    assert twice[("de", "a")] == 196
    assert mixed(spark, sizes, weights, 10**9) == sizes
    assert mixed(spark, sizes, weights, 0) == {}


def test_scarce_documents_are_read_several_times(spark, tmp_path):
    rows = [(0, "word " * 1000, "en", "a")] + [(i, "word " * 100, "en", "a") for i in range(1, 91)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    copies = {r.doc_id: r.copies for r in jobs.mixed_documents(spark, str(tmp_path)).collect()}
    assert copies[0] == 4
    assert sum(copies.values()) == 4 + 30


def test_mixture_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert mixing.mix_documents(docs, [F.col("lang")], {}, 100).count() == 0


def test_quality_model_rejects_unseen_bad_documents(spark):
    """Held-out documents; the insult is made up for the test."""
    rng = random.Random(6)
    text = lambda bad: " ".join([f"w{rng.randrange(300)}" for _ in range(60)] + ["zounderkite"] * bad)
    rows = [(i, f"s{i % 5}", "en", text(i % 4 == 0), 7) for i in range(800)] + [(800, None, None, None, 7), (801, "new", "xx", "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, bad long")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400)], "doc_id long, bad int")
    found = quality.QualityModel(docs, labels, ["source", "lang"]).score(docs)
    assert found.columns == docs.columns + ["bad_score"]
    scores = {r.doc_id: r.bad_score for r in found.collect()}
    assert len(scores) == 802
    wrong = [i for i in range(400, 800) if (scores[i] > 0.5) != (i % 4 == 0)]
    assert len(wrong) <= 4
    nothing = quality.QualityModel(docs, labels.limit(0), ["source"]).score(docs).first()
    assert nothing.bad_score == pytest.approx(0.5)
    assert quality.QualityModel(docs.limit(0), labels, ["source"]).score(docs.limit(0)).count() == 0


def test_sparse_sites_take_the_rate_above_them(spark):
    rows = [(i, f"s{i % 4}", i % 4 == 0) for i in range(400)] + [(400, "s9", True)]
    docs = spark.createDataFrame([(i, s, "same text") for i, s, _ in rows], "doc_id long, source string, text string")
    labels = spark.createDataFrame([(i, int(b)) for i, _, b in rows], "doc_id long, bad int")
    rates = {r.source: r.rate for r in quality.QualityModel(docs, labels, ["source"])._level1.collect()}
    assert rates["s0"] > 0.9 and rates["s1"] < 0.1
    assert 0.3 < rates["s9"] < 0.9  # one bad label is not enough to condemn a site


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (300, 200), (200, 300)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 300: 200}
