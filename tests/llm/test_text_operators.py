"""Operators that compare words of documents, against plain Python versions over small tables."""

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from queuepulse.llm import decontaminate, line_dedup, simhash
from queuepulse.llm.text_arrays import Words

DOCS = "doc_id long, text string, node string, n long"  # the last two clash with inner names


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], DOCS)


def test_words_match_a_regular_expression():
    texts = ["", None, "One two,THREE", "ÄB éÉ x9", "-", "a" * 1000 + " b", "no_break", "end"]
    words = Words(pa.array(texts))
    for i, text in enumerate(texts):
        assert words.spell(words.first[i], words.first[i + 1]) == words_of(text)
    hashes, at = words.shingles(2)
    assert len(hashes) == sum(max(len(words_of(t)) - 1, 0) for t in texts)
    assert (np.diff(at) > 0).all()
    same = Words(pa.array(["one TWO", "zero one two"]))
    assert same.shingles(2)[0][0] == same.shingles(2)[0][2]


def brute_hits(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(1)
    items = [(i, prose(rng, n)) for i, n in enumerate([30, 12, 10, 9, 2, 1, 25])] + [(7, None), (8, " . "), (0, "w1 w2 w3 w4")]
    texts = [prose(rng, 80) for _ in range(20)] + [None, "", "?!"]
    for i, (_, item) in enumerate(items[:7]):
        part = " ".join(item.split()[: 20 + i]).upper()
        texts.append(f"{prose(rng, 15)} {part}, {prose(rng, 9)} {item}")
        texts.append(" ".join(item.split()[1:10]))
        texts.append(item)
    found = decontaminate.find_benchmark_passages(
        frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_words, row.n_hit, row["items"]) == brute_hits(texts[row.doc_id], items), row
        assert row.contaminated == (row.n_hit > 0)


def test_benchmark_passages_of_empty_tables(spark):
    docs, items = frame(spark, ["a b c"]), spark.createDataFrame([], "item_id long, text string")
    row = decontaminate.find_benchmark_passages(docs, items).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (3, 0, False)
    assert decontaminate.find_benchmark_passages(docs.limit(0), items).count() == 0


def brute_fingerprint(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", words) if w]
    grams = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \t", "One two", "one  TWO", "Été un deux\u00a0trois quatre"]
    for _ in range(12):
        base = prose(rng, 300).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    prints = [brute_fingerprint(t) for t in texts]
    rows = simhash.near_duplicates(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    expected = components(prints, 2)
    assert len(set(expected)) < len(texts) - 20
    for row in rows:
        assert row.fingerprint % 2**64 == prints[row.doc_id]
        assert row.component_id == expected[row.doc_id]
    assert simhash.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_fingerprints_within_reach_share_an_anchor(spark):
    """All pairs up to the distance meet, also in long chains and with the bit outside the code."""
    rng = random.Random(3)
    prints = [rng.getrandbits(64)]
    for _ in range(60):
        prints.append(prints[-1] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints += [prints[0] ^ (1 << 63), prints[5] ^ (1 << 63) ^ 1]
    prints = list(dict.fromkeys(prints))
    nodes = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)],
                                  "node long, fingerprint long")
    at = simhash._at_anchors(nodes, 2).groupBy("anchor").agg({"node": "collect_set"}).collect()
    met = {(i, j) for row in at for i in row[1] for j in row[1]}
    for i, p in enumerate(prints):
        assert all((i, j) in met for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2)


def test_repeated_runs_of_lines_go(spark):
    header = "Common header\nSecond line"
    texts = [f"{header}\none\ntwo\n\nthree", f"start\n{header}  \nfour", "two\nalone", "one\ntwo\n\n three\nfive",
             None, "", "x\nx\nx\nx\nx", f"{header}\none\ntwo\n\nthree", "a very common line"]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(9)] == [
        texts[0], "start\nfour", texts[2], "\nfive", None, "", "x\nx", "", texts[8]]
    assert rows[1].removed_lines == 2 and rows[4].removed_lines == 0 and rows[1].node == "x"
    assert line_dedup.drop_repeated_lines(frame(spark, texts).limit(0)).count() == 0


def test_a_long_line_between_new_lines_goes_and_a_short_one_stays(spark):
    shared = "This one line has enough words"
    texts = [f"alpha\n{shared}\nbeta\nshort line", f"gamma\n\n  {shared}\t\ndelta\nshort line\nomega", shared]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(3)] == [texts[0], "gamma\n\ndelta\nshort line\nomega", ""]
    assert [rows[i].removed_lines for i in range(3)] == [0, 1, 1]


def brute_windows(values, size):
    found = set()
    for i, v in enumerate(values):
        if v:
            left = max([j for j in range(i) if values[j] <= v], default=-1) + 1
            right = min([j for j in range(i + 1, len(values)) if values[j] < v], default=len(values)) - 1
            if right - left + 1 >= size:
                found.add((i, left, right))
    return found
