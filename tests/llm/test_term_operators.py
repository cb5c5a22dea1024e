"""Operators that count terms over the whole corpus, against plain Python versions over small tables."""

import random
import re
from collections import Counter, defaultdict

from queuepulse.llm import collocations, divergence, term_runs

DOCS = "doc_id long, text string, lang string, source string, term string, count long"  # the last two clash with inner names


def frame(spark, rows):
    return spark.createDataFrame([(i, *row, "x", i) for i, row in enumerate(rows)], DOCS)


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def mixed_rows(rng, n=260):
    """Random prose in which some phrases recur, with marks, odd white space and rows to trip over."""
    vocabulary = [f"W{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)] + ["Ünter", "œuvre", "a1b", "x\0y"]
    rows = []
    for i in range(n):
        words = []
        while len(words) < 60:
            words += rng.choice([["north", "Sea", "oil", "field"], ["red", "fox"], [rng.choice(vocabulary)],
                                 [rng.choice(vocabulary)], ["north", "sea"]])
            words[-1] += rng.choice(["", "", "", "", ".", ",", "\n", "\t", "?!"])
        rows.append((" ".join(words), rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "ü", None])))
    rows += rows[:20]
    return rows + [(None, "en", "a"), ("", "xx", "empty"), ("1 2 3", "xx", "other"), ("rare " * 40, "yy", "one"),
                   ("north sea " * 20_000, "en", "a"), (" \t\n.", None, None)]


def expected_phrases(rows, min_count, top):
    found = defaultdict(Counter)
    for text, lang, _ in rows:
        counts = found["und" if lang is None else lang]
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower(text)):
            words = tuple(re.findall(r"[^ \t]+", piece))
            for i in range(len(words)):
                for k in range(1, min(4, len(words) - i) + 1):
                    counts[words[i:i + k]] += 1
    out = []
    for lang, counts in found.items():
        n = sum(c for p, c in counts.items() if len(p) == 1)
        kept = {p: c for p, c in counts.items() if len(p) > 1 and c >= min_count}
        hidden = {p[i:i + k] for p, c in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * c >= 80 * counts[p[i:i + k]]}
        rows = []
        for p, a in kept.items():
            if p not in hidden:
                score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_collocations_match_brute_force(spark, monkeypatch):
    rows = mixed_rows(random.Random(3))
    docs, expected = frame(spark, rows).repartition(5), expected_phrases(rows, 30, 40)
    assert len({row[0] for row in expected}) >= 4
    assert sorted(map(tuple, collocations.collocations(docs, top=40).collect())) == expected
    # Words as hashes, and several blocks per task.
    monkeypatch.setattr(collocations, "SHARED_WORDS", 3)
    monkeypatch.setattr(collocations, "_BLOCK_ROWS", 100)
    assert sorted(map(tuple, collocations.collocations(docs, top=40).collect())) == expected
    assert collocations.collocations(docs.limit(0)).count() == 0


def expected_divergence(rows, min_docs, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        share = {}
        for source in [*sources, None]:
            own = counts[lang, source] if source is not None else sum((counts[lang, s] for s in sources), Counter())
            total = sum(own[t] for t in kept)
            share[source] = {t: 1 + 10**9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}
        for source in sources:
            pairs = [(-sum(gap(share[source][t], share[o][t]) for t in kept), o.encode()) for o in sources if o != source]
            terms = [(-gap(share[source][t], share[None][t]), t.encode()) for t in kept
                     if counts[lang, source][t] and share[source][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_matches_brute_force(spark, monkeypatch):
    rows = mixed_rows(random.Random(5))
    docs, expected = frame(spark, rows).repartition(5), expected_divergence(rows, 10, 10)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == expected
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # terms that run over several batches
    try:
        assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_full_blocks_leave_as_runs(spark):
    docs = frame(spark, mixed_rows(random.Random(7))).fillna("").coalesce(1)
    table = term_runs.letters_table(b" ")
    whole = term_runs.term_runs(docs, ["lang"], table)
    split = term_runs.term_runs(docs, ["lang"], table, block_bytes=1_000)
    add = lambda runs: sorted(map(tuple, runs.groupBy("lang", "term").sum("count", "docs").collect()))
    assert add(whole) == add(split)
