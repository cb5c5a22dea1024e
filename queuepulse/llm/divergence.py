"""How much the vocabularies of a language's sources differ, and by which terms."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.llm.term_runs import letters_table, merge_runs, term_runs
from queuepulse.session import cut_lineage
from queuepulse.sources.tables import small_side

MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# Terms are runs of letters: A-Z, a-z and all characters beyond ASCII.
_LETTERS = letters_table(bytes(range(65)) + bytes(range(91, 97)) + bytes(range(123, 128)))


def _whole(a: Column, b: Column) -> Column:
    """``a / b`` without its fraction, exact beyond 64 bits."""
    return F.call_function("div", a, b)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all ``total`` occurrences in billionths, from 1."""
    scaled = (count.cast("decimal(20,0)") + F.lit(Decimal(2))) * F.lit(Decimal(SCALE))
    return F.when(terms > 0, _whole(scaled, (total + 2 * terms).cast("decimal(20,0)")) + 1)


def _gap(p: Column, q: Column) -> Column:
    """The part of a triangular discrimination that one term with shares p and q adds."""
    return _whole((p - q) * (p - q), p + q)


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _both_hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of sources: what terms that both hold change in the sum of what each holds alone.

    A row is one term with the shares of the sources that hold it.  Rows of a
    batch are shifted against each other, so pairs are never laid out.
    """
    for batch in batches:
        lang, held = batch.column(0).dictionary_encode(), batch.column(1)
        sizes = held.value_lengths().to_numpy(zero_copy_only=False)
        fields = held.flatten().flatten()
        names = fields[0].dictionary_encode()
        p, rest = (field.to_numpy(zero_copy_only=False) for field in fields[1:])
        row = np.repeat(np.arange(len(sizes)), sizes)
        width = len(names.dictionary)
        code = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        tongue = lang.indices.to_numpy(zero_copy_only=False).astype(np.int64)[row]
        parts = []
        for step in range(1, sizes.max(initial=0)):
            a = np.flatnonzero(row[:-step] == row[step:])
            b = a + step
            value = _gaps(p[a], p[b]) - _gaps(p[a], rest[b]) - _gaps(rest[a], p[b]) + _gaps(rest[a], rest[b])
            parts.append(pd.Series(value).groupby((tongue[a] * width + code[a]) * width + code[b]).sum())
        if parts:
            total = pd.concat(parts).groupby(level=0).sum()
            pair = total.index.to_numpy()
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(pair // width ** 2)), names.dictionary.take(pa.array(pair // width % width)),
                names.dictionary.take(pa.array(pair % width)), pa.array(total.to_numpy())],
                ["lang", "source", "item", "value"])


def _pair_values(rates: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language.

    The sum over all terms starts as if neither source held any of them.  Each
    distinct share that a source has corrects it by the number of terms with
    that share; terms that both hold correct it once more.
    """
    one = groups.select("lang", "source", "terms", F.col("rest").alias("own_rest"))
    other = small_side(groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("item_rest")))
    base = one.join(other, "lang").where("source != item").select(
        "lang", "source", "item", F.coalesce(F.col("terms") * _gap(F.col("own_rest"), F.col("item_rest")), F.lit(0)).alias("value"))
    alone = (rates.groupBy("lang", "source", "share", "rest").agg(F.count(F.lit(1)).alias("n"))
             .join(other, "lang").where("source != item")
             .groupBy("lang", "source", "item").agg(F.sum(F.col("n") * (
                 _gap(F.col("share"), F.col("item_rest")) - _gap(F.col("rest"), F.col("item_rest")))).alias("value")))
    held = rates.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "rest")).alias("held"))
    both = held.select("lang", "held").mapInArrow(_both_hold, "lang string, source string, item string, value long")
    corrections = cut_lineage(alone.unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    turned = corrections.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return (base.unionByName(corrections).unionByName(turned)
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets a source apart.

    Part ``pair`` compares a source with every other one of its language, part
    ``term`` lists the ``top_terms`` terms that it uses more than its language does.
    Terms in fewer than ``min_docs`` documents of a language do not count.  Values
    are triangular discriminations of smoothed shares in billionths, in whole numbers.

    Null texts, languages and sources read as empty ones.  Repeated rows count as
    documents of their own.  A source without terms is compared by smoothed shares
    alone, and a language without terms has zeros.  Ties rank by item.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = cut_lineage(merge_runs(term_runs(docs, ["lang", "source"], _LETTERS), min_docs))
    counts = found.select("lang", "term", F.aggregate("count", F.lit(0).cast("long"), lambda a, b: a + b).alias("all"),
                          F.explode(F.arrays_zip("source", "count")).alias("x")).select("lang", "term", "all", "x.*")
    terms = found.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
              .fillna(0, ["total", "terms"]))
    groups = groups.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))
    groups = cut_lineage(groups.withColumn("rest", _share(F.lit(0), F.col("total"), F.col("terms"))))
    rates = counts.join(small_side(groups), ["lang", "source"]).select(
        "lang", "source", "term", "rest", _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("usual"))
    own = rates.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("share"), F.col("usual")).alias("value"))
    by_value = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("value"), "item"))
    own = own.withColumn("rank", by_value("lang", "source")).where(F.col("rank") <= top_terms)
    pairs = _pair_values(rates, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", by_value("lang", "source")).unionByName(own)
