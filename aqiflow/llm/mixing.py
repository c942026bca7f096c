"""Mixes sources to target weights under a token budget.

Weights are set per level of a tree, such as domain, language and source.  From
the root down, a node's budget is shared among its children by weight; what a
child can't fill goes to its siblings, and only a whole branch's shortage
reaches other branches.  Each leaf then gives the documents that come first in
a seeded order, whole epochs before part of the next, up to its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqiflow.llm.common import stored

_BUCKET_ROWS = 10_000


def _weight(level: str, weights: dict[str, float]) -> Column:
    """Weight of a node among its siblings; values that aren't listed weigh 1."""
    weight = F.lit(1.0)
    for value, w in weights.items():
        weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, weights: dict[str, dict[str, float]], target: float | None) -> DataFrame:
    """Add ``budget`` to one row per leaf with its level columns and ``supply``, its most tokens.

    ``weights`` names the levels from the root down, each with weights by value.
    Without a target the budget is everything the leaves can supply.
    """
    levels = list(weights)
    total = leaves.agg(F.sum("supply").alias("all")).select(
        F.least(F.col("all").cast("double"), F.lit(target).cast("double")).alias("budget"))
    budgets = total.withColumn("_root", F.lit(0))
    for depth, level in enumerate(levels):
        parents, path = ["_root", *levels[:depth]], ["_root", *levels[:depth + 1]]
        nodes = (leaves.withColumn("_root", F.lit(0)).groupBy(*path).agg(F.sum("supply").alias("cap"))
                 .withColumn("weight", _weight(level, weights[level])).filter("weight > 0")
                 .join(budgets, parents))
        # Children are full in the order of supply per weight; the water level is the highest any of them sees.
        siblings = Window.partitionBy(*parents)
        order = siblings.orderBy(F.col("cap") / F.col("weight"), level)
        before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        budgets = (nodes.withColumn("seen", (F.col("budget") - before) / open_weight)
                   .withColumn("share", F.max("seen").over(siblings))
                   .select(*path, F.least("cap", F.col("weight") * F.col("share")).alias("budget")))
    return leaves.join(budgets.drop("_root"), levels)


def _place(seed: int, epoch: Column) -> Column:
    """A document's place in the order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def _cuts(docs: DataFrame, leaves: DataFrame, levels: list[str], seed: int) -> DataFrame:
    """The place up to which each leaf's last, partial epoch is taken.

    Tokens are summed per slice of the order, so a leaf of any size spreads over
    many tasks; only the slice in which the budget ends is looked at row by row.
    """
    place = _place(seed, F.col("epochs"))
    slices = F.greatest(F.ceil(F.col("docs") / _BUCKET_ROWS), F.lit(1))
    at = F.floor((place.cast("double") / 2.0 ** 64 + 0.5) * slices)
    rows = docs.join(leaves, levels).select(*levels, "rest", "n_tokens", place.alias("place"), at.alias("slice"))
    sums = rows.groupBy(*levels, "slice").agg(F.sum("n_tokens").alias("tokens"))
    order = Window.partitionBy(*levels).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    last = rows.join(sums, [*levels, "slice"]).filter(
        (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
    running = F.sum("n_tokens").over(Window.partitionBy(*levels, "slice").orderBy("place"))
    return (last.withColumn("until", F.col("before") + running).filter("until > rest")
            .groupBy(*levels).agg(F.min("place").alias("cut")))


def mix(docs: DataFrame, weights: dict[str, dict[str, float]], n_tokens: Column, *, target_tokens: float | None = None,
        target_share: float | None = None, max_epochs: int = 1, seed: int = 1) -> DataFrame:
    """All columns of ``docs`` for each taken document, with ``epoch`` and ``n_tokens``,
    which replace columns of these names.

    The budget is ``target_tokens``, or ``target_share`` of the corpus's tokens.  A
    document is repeated in up to ``max_epochs`` epochs where its leaf is short.
    A leaf never exceeds its budget; it misses it by less than one document.
    Null level values form a node of their own, weighted as "".  Documents
    without tokens are taken with the order's prefix.  doc_id must be unique.
    """
    levels = list(weights)
    keys = {level: F.coalesce(F.col(level).cast("string"), F.lit("")) for level in levels}
    counted = stored(docs.select("doc_id", *[k.alias(level) for level, k in keys.items()],
                                 n_tokens.cast("long").alias("n_tokens")), "token-counts")
    leaves = counted.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs"))
    if target_share is not None:
        target_tokens = target_share * (counted.agg(F.sum("n_tokens")).first()[0] or 0)
    leaves = leaf_budgets(leaves.withColumn("supply", F.col("tokens") * max_epochs), weights, target_tokens)
    # The division's last digits must not cost a leaf its last document.
    full = F.floor((F.col("budget") + 1e-6 * F.col("tokens")) / F.greatest("tokens", F.lit(1)))
    leaves = stored(leaves.withColumn("epochs", full.cast("int"))
                    .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "leaf-budgets")
    partial = leaves.filter((F.col("epochs") < max_epochs) & (F.col("tokens") > 0))
    plan = stored(leaves.join(_cuts(counted, partial, levels, seed), levels, "left")
                  .select(*[F.col(level).alias(f"_{level}") for level in levels], "epochs", "cut"), "leaf-plan")
    epoch = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")
    # Packed, so that no column of the documents can clash with the plan's.
    packed = docs.select("doc_id", F.struct(*docs.columns).alias("doc"), n_tokens.cast("long").alias("n_tokens"),
                         *[k.alias(f"own_{i}") for i, k in enumerate(keys.values())])
    on = [F.col(f"own_{i}") == F.col(f"_{level}") for i, level in enumerate(levels)]
    taken = packed.join(plan, on).select("doc_id", "doc", "n_tokens", "epochs", "cut", epoch).filter((F.col("epoch") < F.col("epochs"))
        | (F.col("epoch") == F.col("epochs")) & (_place(seed, F.col("epochs")) < F.col("cut")))
    return taken.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("n_tokens", "epoch")],
                        "n_tokens", "epoch")


def _count(text: Column, characters: str) -> Column:
    """How often any of the characters occurs."""
    return sum((F.length(text) - F.length(F.replace(text, F.lit(c))) for c in characters), F.lit(0))


def text_domain(text: Column) -> Column:
    """What kind of content a text is: ``table`` if cells are ruled by bars, ``markup`` if full of symbols, else ``prose``."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(_count(text, "|") > 0.05 * F.length(text), "table")
            .when(_count(text, "#*$%&") > 0.05 * F.length(text), "markup").otherwise("prose"))


def count_tokens(text: Column) -> Column:
    """Runs of characters between single spaces or line breaks, as a cheap count of tokens."""
    text = F.coalesce(text, F.lit(""))
    return _count(text, " \n") + (F.length(text) > 0).cast("int")
