"""Text measures against plain Python versions, and held-out labels for the bands."""

import math
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from queuepulse.llm import fertility, jobs

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def expected(text, model):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    ids = [i for word in words for i in model.encode(word)]
    n = max(len(ids), 1)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words), round(sum(map(len, words)) / n, 9),
            round(sum(model.is_byte(i) for i in ids) / n, 9), round(-sum(c / n * math.log2(c / n) for c in Counter(ids).values()), 9))


def test_measures_match_brute_force(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choice(["Haus", "the", "l'été", "x#y", "<b>", "漢字", "𓀀𓀁", "a\0b"]) for _ in range(n))
    texts = [None, "", " \t\v\n", "one", "a\nb\na\n\n\na \n a", "same words in this line of eight words\n" * 5, "   x", "y" * 50_000]
    texts += [prose(rng.randrange(1, 200)) for _ in range(40)] + [prose(300_000)]
    texts += texts[-3:-1]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "en", 0, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_words int, size string")
    found = {row.doc_id: row for row in fertility.rate_texts(docs, MODEL).collect()}
    assert len(found) == len(texts)
    model = SentencePieceProcessor(model_file=MODEL)
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed,
                round(row.token_chars, 9), round(row.byte_share, 9), round(row.entropy, 9)) == expected(text, model)
        assert row.kept == (not row.base_failed)  # too few documents for a band
    assert fertility.rate_texts(docs.limit(0), MODEL).count() == 0


def test_bands_reject_junk_and_keep_clean_text(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rated = jobs.vocabulary_fit(spark, folder).where("n_words >= 20").join(labels, "doc_id")
    shares = {row.quality: row.kept for row in rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[0] < 0.1 and shares[1] > 0.97
