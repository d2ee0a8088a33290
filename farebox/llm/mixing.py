"""Mix the sources of a corpus to target weights.

Every source gets a token budget, and its documents fill it. Whole epochs come
first; what is left of the budget goes to documents in the order of their
Efraimidis-Spirakis keys, ``-ln(u) / weight`` with ``u`` drawn from a hash of
the document id, so that better documents tend to come early and a rerun draws
the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.columns import without

RESULTS = ["source_size", "target", "taken"]


def word_count(text: Column) -> Column:
    """Words of a text, parted by blanks and tab to carriage return; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, shares: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``target`` to one row per source (``origin``, ``source_size``).

    Sources in code-point order, NULL last, take the ``shares`` in turn, and
    split the sum of all sizes by them. No target exceeds ``max_epochs`` times
    its source; the excess goes to the others by share. All targets are then
    the share times one common level, or the limit, so the level follows from
    running sums over the sources in the order in which they reach their limit.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("origin") == "", "origin"))
    share = F.element_at(F.array(*(F.lit(float(s)) for s in shares)), F.pmod(place - 1, F.lit(len(shares))).cast("int") + 1)
    rows = sizes.withColumn("share", share).withColumn("limit", F.col("source_size") * float(max_epochs))
    order = everything.orderBy(F.col("limit") / F.col("share"), "origin")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("share").over(after))
    fits = F.when(F.col("level") <= F.col("limit") / F.col("share"), F.col("level"))
    level = F.max(fits).over(everything)
    return rows.select("origin", "source_size", F.least("limit", level * F.col("share")).alias("target"))


def mix_sources(
    docs: DataFrame,
    shares: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    buckets: int = 1024,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    weight: str | None = None,
) -> DataFrame:
    """``docs`` plus ``source_size``, ``target`` and ``taken``, the number of
    words the mix takes from each row, repeats counted.

    A source's ``taken`` add up to its target, rounded: the document on the edge
    of the budget is taken in part. No row gives more than ``max_epochs`` times
    its size. A NULL size counts as 0; a NULL ``weight`` (document quality) as 1;
    a weight of 0 or less comes last. NULL is a source of its own. Rows equal in
    id and size are interchangeable, and each is taken for itself. Input columns
    named like a result give way to it.

    A source may hold most of the corpus, so its documents are cut into
    ``buckets`` by their keys. Only the buckets' sums meet in one place per
    source; each document needs the sum before its bucket and its place within.
    """
    docs = without(docs, *RESULTS)
    u = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 11) + 0.5) / float(1 << 53)
    quality = F.coalesce(F.col(weight).cast("double"), F.lit(1.0)) if weight else F.lit(1.0)
    draw = F.when(quality > 0, -F.log(u) / quality).otherwise(F.lit(float("inf")))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("origin"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("words"),
        F.col(key).alias("id"),
        draw.alias("draw"),
    ).withColumn("bucket", F.least(F.lit(buckets - 1), F.floor((1 - F.exp(-F.col("draw"))) * buckets)))
    parts = rows.groupBy("origin", "bucket").agg(F.sum("words").alias("words"))
    targets = source_targets(parts.groupBy("origin").agg(F.sum("words").alias("source_size")), shares, max_epochs)
    earlier = Window.partitionBy("origin").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("origin", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    place = parts.join(targets, "origin")
    within = Window.partitionBy("origin", "bucket").orderBy("draw", "id", "words").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("words").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return (
        rows.join(place, ["origin", "bucket"])
        .withColumn("start", start)
        .withColumn("epochs", epochs)
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumn("part", F.greatest(F.lit(0), F.least("words", F.col("rest") - F.col("start"))))
        .select("row.*", "source_size", "target", (F.col("epochs") * F.col("words") + F.col("part")).cast("long").alias("taken"))
    )


def with_quality(docs: DataFrame, labels: DataFrame, low: float = 0.5, key: str = "doc_id") -> DataFrame:
    """Add ``quality`` from labels (doc_id, quality 0 or 1): documents marked 0 get
    the weight ``low``, all others, unlabelled ones included, 1."""
    poor = labels.where("quality = 0").select(F.col("doc_id").alias(key)).distinct().withColumn("quality", F.lit(low))
    joined = without(docs, "quality").join(poor, key, "left")
    return joined.withColumn("quality", F.coalesce("quality", F.lit(1.0)))
