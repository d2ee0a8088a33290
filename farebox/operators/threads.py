"""Issue threads from exported tracker snapshots.

An export row is (issue_key, exported_at, payload) where the payload is the
tracker's JSON for one issue. Its rich-text trees may nest deeper than the JVM's
JSON reader goes, so a row-wise Python function reads the payload and returns it
with plain texts in place of the trees. The one shuffle picks each issue's latest
export; after that an issue is one row holding its comment list, and the
approval cut, transcript and bullets are computed inside that row with
array functions. No step groups comments, so an issue with a huge thread
costs no more than its own payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.richtext import FLAT_ISSUE, flatten_issue
from farebox.sources import store

APPROVAL_MARKER = "approved"
# Texts printed for an issue without comments and without refinements.
NO_COMMENTS = "(no comments)"
NO_REFINEMENTS = "(none — implement the ticket description as-is)"


def latest_issue_exports(exports: DataFrame) -> DataFrame:
    """One row per issue_key: its latest export. Repeated deliveries of one
    snapshot are identical, so they collapse. The max is combined map-side,
    so only one candidate per issue and task is shuffled."""
    latest = exports.groupBy("issue_key").agg(F.max(F.struct("exported_at", "payload")).alias("m"))
    return latest.select("issue_key", F.col("m.exported_at").alias("exported_at"), F.col("m.payload").alias("payload"))


def merge_issue_exports(spark: SparkSession, current_path: str, exports: DataFrame) -> DataFrame:
    """Upsert a batch of exports into the issue table at ``current_path`` and return
    the table: one row per issue, its latest export.

    The merged table is written beside the stored one and then takes its place, so a
    merge that stops leaves what was stored. A batch without news writes nothing.
    Merging is idempotent, and the order of batches doesn't matter.
    """
    merged = latest_issue_exports(exports)
    if store.current_slot(spark, current_path):
        stored = store.read_table(spark, current_path)
        known = stored.select("issue_key", F.col("exported_at").alias("known_at"))
        news = merged.join(known, "issue_key", "left").where("known_at is null or exported_at > known_at")
        if news.isEmpty():
            return stored
        merged = latest_issue_exports(stored.unionByName(merged))
    store.write_table(merged, current_path)
    return store.read_table(spark, current_path)


def _parsed(exports: DataFrame, *others: str) -> DataFrame:
    return exports.select("issue_key", *others, F.from_json(flatten_issue(F.col("payload")), FLAT_ISSUE).alias("issue"))


def flatten_descriptions(latest: DataFrame) -> DataFrame:
    """issue_key and the plain text of its description tree, not stripped."""
    return _parsed(latest).select("issue_key", F.col("issue.description_text"))


def issue_threads(latest: DataFrame) -> DataFrame:
    """One row per issue: summary, stripped description and ``thread``, its
    comments in list order as (pos, author, body, created) structs.

    Missing summary or created give '', a missing or NULL author 'Unknown',
    a missing body ''. Every later step works on this array inside the row,
    so no comment is shuffled again after the latest export is chosen.
    """
    thread = F.transform(
        "issue.comments", lambda c, i: F.struct(i.cast("long").alias("pos"), c["author"], c["body"], c["created"])
    )
    return _parsed(latest).select("issue_key", "issue.summary", "issue.description", thread.alias("thread"))


def explode_comments(threads: DataFrame) -> DataFrame:
    """Ordered comment rows of each issue. An issue whose comment list is
    missing or empty keeps one row with pos, author, body and created NULL."""
    return threads.select(
        "issue_key", "summary", "description", F.explode_outer("thread").alias("c")
    ).select("issue_key", "summary", "description", "c.pos", "c.author", "c.body", "c.created")


def _refinements(thread: Column, marker: str) -> Column:
    """The comments before the last marker (all of them without a marker),
    markers removed, in list order."""

    def is_marker(c: Column) -> Column:
        return F.lower(c["body"]) == F.lit(marker)

    last = F.array_max(F.transform(thread, lambda c: F.when(is_marker(c), c["pos"])))
    return F.filter(thread, lambda c: (last.isNull() | (c["pos"] < last)) & ~is_marker(c))


def issue_history(exports: DataFrame, marker: str = APPROVAL_MARKER) -> DataFrame:
    """How long each issue held each value: (issue_key, field, value, valid_from, valid_to).

    The fields are summary, description, comments (their number) and approved
    (whether any comment is the marker), all as text. A value holds from the first
    export that shows it to the next one that shows another; ``valid_to`` is NULL for
    the current value. A value that comes back later gets a row of its own. Repeated
    exports change nothing.
    """
    comments = F.coalesce("issue.comments", F.array())
    fields = {
        "summary": F.col("issue.summary"),
        "description": F.col("issue.description"),
        "comments": F.size(comments).cast("string"),
        "approved": F.exists(comments, lambda c: F.lower(c["body"]) == F.lit(marker)).cast("string"),
    }
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), value.alias("value")) for name, value in fields.items()])
    seen = _parsed(exports, "exported_at").select("issue_key", "exported_at", F.inline(pairs))
    by_time = Window.partitionBy("issue_key", "field").orderBy("exported_at")
    before = F.lag(F.struct("value")).over(by_time)
    changes = seen.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value")))
    return changes.select(
        "issue_key", "field", "value", F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(by_time).alias("valid_to")
    )


def comments_before_approval(threads: DataFrame, marker: str = APPROVAL_MARKER) -> DataFrame:
    """Per issue, the comments before the last approval marker, markers removed;
    all comments when there is no marker. Order is list position."""
    kept = threads.select("issue_key", F.explode(_refinements(F.col("thread"), marker)).alias("c"))
    return kept.select("issue_key", "c.pos", "c.author", "c.body", "c.created")


def thread_digest(threads: DataFrame, marker: str = APPROVAL_MARKER) -> DataFrame:
    """Per issue: the transcript ('[created] author: body' lines) and the
    refinement bullets ('- body'), with a placeholder for each empty part."""
    thread = F.coalesce(F.col("thread"), F.array())
    lines = F.transform(
        thread, lambda c: F.concat(F.lit("["), c["created"], F.lit("] "), c["author"], F.lit(": "), c["body"])
    )
    kept = _refinements(thread, marker)
    bullets = F.transform(kept, lambda c: F.concat(F.lit("- "), c["body"]))
    return threads.select(
        "issue_key",
        F.when(F.size(thread) > 0, F.array_join(lines, "\n")).otherwise(F.lit(NO_COMMENTS)).alias("transcript"),
        F.when(F.size(kept) > 0, F.array_join(bullets, "\n")).otherwise(F.lit(NO_REFINEMENTS)).alias("refinements"),
    )
