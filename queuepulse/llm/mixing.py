"""Mixing documents to target weights down a tree such as domain, language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.session import cut_lineage
from queuepulse.sources.tables import small_side

ORDER_BUCKETS = 1024  # a leaf's seeded order is summed in this many independent parts

Weights = dict[tuple[str | None, ...], float]


def count_words(text: Column) -> Column:
    """Words between white space: the token measure where no tokenizer ran."""
    return F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")), F.lit(0)).cast("long")


def _weight(node: Column, depth: int, weights: Weights) -> Column:
    """A node's weight among its siblings; 1 where none is given."""
    out = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == depth:
            same = F.lit(True)
            for i, name in enumerate(path):
                same = same & node[f"l{i}"].eqNullSafe(F.lit(name))
            out = F.when(same, F.lit(float(weight))).otherwise(out)
    return out


def _share_out(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` over its nodes by weight, none above its capacity.

    What a full node cannot take goes to its siblings by their weights.  Nodes fill
    up in the order of capacity per weight, so the full ones are a prefix of it.
    """
    order = Window.partitionBy("parent").orderBy(F.expr("coalesce(try_divide(capacity, weight), double('infinity'))"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    siblings = Window.partitionBy("parent")
    return (nodes.withColumn("full", (F.col("weight") > 0) & (F.col("capacity") * weight_left <= left * F.col("weight")))
            .withColumn("spare", F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(siblings))
            .withColumn("open", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings))
            .select("node", F.when(F.col("full"), F.col("capacity")).otherwise(
                F.coalesce(F.expr("try_divide(spare * weight, open)"), F.lit(0.0))).alias("budget")))


def leaf_budgets(leaves: DataFrame, depth: int, weights: Weights, total: float, max_epochs: int) -> DataFrame:
    """``node`` and ``budget`` of every leaf of ``leaves`` (node, tokens).

    The total flows from the root to the leaves.  A subtree can take at most its
    tokens times ``max_epochs``, so a shortage is made up by siblings, and leaves
    a subtree only when all of that subtree is used up.
    """
    above = F.lit(float(total))
    budgets = None
    for level in range(1, depth + 1):
        prefix = lambda n: F.struct(*[F.col("node")[f"l{i}"].alias(f"l{i}") for i in range(n)] or [F.lit(0).alias("root")])
        nodes = leaves.groupBy(prefix(level).alias("node")).agg(
            (F.sum("tokens") * max_epochs).cast("double").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(F.col("node"), level, weights)).withColumn("parent", prefix(level - 1))
        nodes = nodes.withColumn("budget", above) if budgets is None else nodes.join(
            budgets.withColumnRenamed("node", "parent"), "parent")
        budgets = _share_out(nodes)
    return budgets


def mix_documents(docs: DataFrame, levels: list[Column], weights: Weights, total_tokens: float,
                  tokens: Column | None = None, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that make up the mixture, with ``copies``: in how many epochs each one is read.

    ``levels`` name a document's place in the tree from the root down, and
    ``weights`` maps a node's path to its weight among its siblings (1 if absent).
    A leaf reads its documents in a new seeded order in every epoch: whole epochs
    first, then the longest prefix that fits the rest of its budget.  A leaf is
    thus below its budget by less than one document.

    A null level is a node of its own.  Texts without words count no tokens and
    come with the prefix they fall into.  Rows that share a doc_id stay together.
    An empty table, or a budget of zero, selects nothing with tokens.
    Text is never shuffled: a leaf's prefix is a bound on the order key.
    """
    leaf = F.struct(*[c.cast("string").alias(f"l{i}") for i, c in enumerate(levels)])
    tokens = count_words(F.col("text")) if tokens is None else tokens
    rows = cut_lineage(docs.select(leaf.alias("node"), F.col("doc_id").alias("doc"), tokens.alias("tokens")))
    leaves = cut_lineage(rows.groupBy("node").agg(F.sum("tokens").alias("tokens")))
    budgets = leaf_budgets(leaves, len(levels), weights, total_tokens, max_epochs)
    # A budget that equals a whole number of epochs must not fall short of it by rounding.
    plan = cut_lineage(leaves.join(budgets, "node").withColumn("budget", F.floor(F.col("budget") + 1e-3))
                       .withColumn("epochs", F.coalesce(F.expr("floor(try_divide(budget, tokens))"), F.lit(0)))
                       .select("node", "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")))
    key = lambda epochs, doc: F.xxhash64(F.lit(seed), F.col(epochs), F.col(doc))
    bucket = F.shiftright("key", 64 - (ORDER_BUCKETS.bit_length() - 1))
    ordered = (rows.join(small_side(plan), "node").where("rest > 0").withColumn("key", key("epochs", "doc"))
               .withColumn("bucket", bucket))
    sums = ordered.groupBy("node", "bucket").agg(F.sum("tokens").alias("sum"))
    earlier = Window.partitionBy("node").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("node", "bucket", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    up_to = Window.partitionBy("node", "bucket").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (ordered.withColumn("within", F.sum("tokens").over(up_to)).join(sums, ["node", "bucket"])
            .where("before + within <= rest").groupBy("node").agg(F.max("key").alias("cut")))
    plan = cut_lineage(plan.join(cuts, "node", "left").select("node", "epochs", "cut"))
    copies = F.col("_plan.epochs") + F.coalesce(
        (key("_plan.epochs", "doc_id") <= F.col("_plan.cut")).cast("int"), F.lit(0))
    return (docs.drop("copies").join(small_side(plan.select(F.struct("*").alias("_plan"))), leaf == F.col("_plan.node"))
            .withColumn("copies", copies.cast("int")).drop("_plan").where("copies > 0"))
