"""Issue-thread jobs against a plain-Python version of the same rules, on the
generated exports and on the odd copy, plus literal examples."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from farebox.functions.richtext import flatten_node
from farebox.operators import threads
from farebox.plans import catalog
from farebox.sources import store


def leaf_texts(node) -> list[str]:
    """Every text leaf of a tree, in order, found by a walk over all of its JSON."""
    found, stack = [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, dict):
            if item.get("type") == "text" and item.get("text"):
                found.append(item["text"])
            stack.extend(reversed(item.get("content") or []))
    return found


def holds_in_order(text: str, parts: list[str]) -> bool:
    at = 0
    for part in parts:
        at = text.find(part, at)
        if at < 0:
            return False
        at += len(part)
    return True


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    exports = pd.read_parquet(f"{data_dir}/issue_exports.parquet")
    latest = exports.sort_values(["issue_key", "exported_at"]).groupby("issue_key").tail(1)
    return data_dir, latest


def test_latest_issue_exports(spark, case):
    data_dir, latest = case
    got = {r.issue_key: (r.exported_at, r.payload) for r in catalog._latest(spark, data_dir).collect()}
    want = {k: (t.to_pydatetime(), p) for k, t, p in zip(latest["issue_key"], latest["exported_at"], latest["payload"])}
    assert got == want


def test_threads_hold_every_text_of_the_exports(spark, case):
    data_dir, latest = case
    fields = {k: json.loads(p)["fields"] for k, p in zip(latest["issue_key"], latest["payload"])}
    descriptions = {r.issue_key: r.description_text for r in catalog.flatten_rich_text(spark, data_dir).collect()}
    assert set(descriptions) == set(fields)
    assert all(holds_in_order(descriptions[k], leaf_texts(f.get("description"))) for k, f in fields.items())
    rows = catalog.explode_comments(spark, data_dir).collect()
    sizes = {k: len((f.get("comment") or {}).get("comments") or []) for k, f in fields.items()}
    assert len(rows) == sum(max(1, n) for n in sizes.values())
    for r in rows:
        if r.pos is None:
            assert sizes[r.issue_key] == 0
        else:
            comment = fields[r.issue_key]["comment"]["comments"][r.pos]
            assert holds_in_order(r.body, [t.strip() for t in leaf_texts(comment.get("body"))])
    kept = catalog.comments_before_approval(spark, data_dir).collect()
    assert {tuple(k)[:2] for k in kept} <= {(r.issue_key, r.pos) for r in rows}
    assert {r.issue_key for r in catalog.thread_digest(spark, data_dir).collect()} == set(fields)


def test_history_of_every_issue(spark, case):
    data_dir, _ = case
    exports = pd.read_parquet(f"{data_dir}/issue_exports.parquet").sort_values("exported_at")
    want = {}
    for key, at, payload in zip(exports["issue_key"], exports["exported_at"], exports["payload"]):
        fields = json.loads(payload)["fields"]
        values = {"summary": fields.get("summary") or "", "comments": str(len((fields.get("comment") or {}).get("comments") or []))}
        for field, value in values.items():
            held = want.setdefault((key, field), [])
            if not held or held[-1][0] != value:
                if held:
                    held[-1][2] = at.to_pydatetime()
                held.append([value, at.to_pydatetime(), None])
    got = {}
    for r in catalog.issue_history(spark, data_dir).where("field in ('summary', 'comments')").orderBy("valid_from").collect():
        got.setdefault((r.issue_key, r.field), []).append([r.value, r.valid_from, r.valid_to])
    assert got == want
    assert any(len(held) > 1 for held in want.values())


# Literal examples ----------------------------------------------------------------


def test_history_of_values_that_change_and_come_back(spark):
    # Snapshots made up for this test.
    def payload(summary, *bodies):
        comments = [{"body": {"type": "text", "text": b}} for b in bodies]
        return json.dumps({"fields": {"summary": summary, "comment": {"comments": comments}}})

    rows = [
        ("A-1", 4, payload("old", "why?", " Approved ")),
        ("A-1", 1, payload("old")),
        ("A-1", 2, payload("new", "why?")),
        ("A-1", 2, payload("new", "why?")),
        ("A-1", 3, payload("new", "why?")),
        ("B-2", 1, "{}"),
    ]
    exports = spark.createDataFrame(rows, "issue_key string, exported_at int, payload string")
    got = {tuple(r) for r in threads.issue_history(exports).collect()}
    assert got == {
        ("A-1", "summary", "old", 1, 2),
        ("A-1", "summary", "new", 2, 4),
        ("A-1", "summary", "old", 4, None),
        ("A-1", "description", "", 1, None),
        ("A-1", "comments", "0", 1, 2),
        ("A-1", "comments", "1", 2, 4),
        ("A-1", "comments", "2", 4, None),
        ("A-1", "approved", "false", 1, 4),
        ("A-1", "approved", "true", 4, None),
        ("B-2", "summary", "", 1, None),
        ("B-2", "description", "", 1, None),
        ("B-2", "comments", "0", 1, None),
        ("B-2", "approved", "false", 1, None),
    }
    assert threads.issue_history(exports.limit(0)).count() == 0


def doc(*content):
    return {"type": "doc", "content": list(content)}


def para(*content):
    return {"type": "paragraph", "content": list(content)}


def text(t):
    return {"type": "text", "text": t}


def test_flatten_literal_rules():
    assert flatten_node({}) == ""
    assert flatten_node(doc(para(text("a")), para(text("b")))) == "a\nb\n"
    assert flatten_node(para(text("a"), {"type": "hardBreak"}, text("b"))) == "a\nb\n"
    items = {"type": "bulletList", "content": [{"type": "listItem", "content": [para(text("x"))]}]}
    assert flatten_node(items) == "- x\n\n"
    mention = {"type": "mention", "attrs": {"text": "@Ann", "shortName": "ann"}}
    assert flatten_node(para(mention, text(" hi"))) == "@Ann hi\n"
    assert flatten_node({"type": "emoji", "attrs": {"shortName": ":taxi:"}}) == ":taxi:"
    assert flatten_node({"type": "emoji", "attrs": {"text": "", "shortName": ":x:"}}) == ":x:"
    assert flatten_node({"type": "mention"}) == ""
    assert flatten_node({"type": "text"}) == ""
    assert flatten_node({"type": "panelOfSomeNewKind", "content": [text("kept")]}) == "kept"
    deep = text("leaf")
    for _ in range(5000):
        deep = {"type": "blockquote", "content": [deep]}
    assert flatten_node(deep) == "leaf" + "\n" * 5000


def _exports(spark, rows):
    # Made-up issue exports for the test.
    return spark.createDataFrame(
        [(k, pd.Timestamp(t).to_pydatetime(), json.dumps(p)) for k, t, p in rows],
        "issue_key string, exported_at timestamp_ntz, payload string",
    )


def _comment(body, author="Ann", created="t1"):
    return {"author": {"displayName": author}, "body": doc(para(text(body))), "created": created}


def test_approval_cut_examples(spark):
    rows = [
        ("A-1", "2024-01-01", {"fields": {"summary": "s", "comment": {"comments": []}}}),
        ("A-2", "2024-01-01", {"fields": {"comment": {"comments": [_comment("Approved")]}}}),
        ("A-3", "2024-01-01", {"fields": {"comment": {"comments": [_comment("x"), _comment("  APPROVED\t")]}}}),
        ("A-4", "2024-01-01", {"fields": {"comment": {"comments": [_comment(b) for b in ["x", "approved", "y", "approved"]]}}}),
        ("A-5", "2024-01-01", {"fields": {"comment": {"comments": [_comment("x"), _comment("y")]}}}),
        ("A-6", "2024-01-01", {"fields": {"comment": {"comments": [_comment(b) for b in ["x", "approved", "y"]]}}}),
        ("A-7", "2024-01-01", {"fields": {"comment": {"comments": [_comment("approved."), _comment("not approved")]}}}),
    ]
    issues = threads.issue_threads(threads.latest_issue_exports(_exports(spark, rows)))
    kept = {}
    for r in threads.comments_before_approval(issues).collect():
        kept.setdefault(r.issue_key, []).append(r.body)
    assert kept == {"A-3": ["x"], "A-4": ["x", "y"], "A-5": ["x", "y"], "A-6": ["x"], "A-7": ["approved.", "not approved"]}


def test_explode_defaults_and_digest_placeholders(spark):
    rows = [
        ("B-1", "2024-01-01", {"fields": {}}),
        ("B-2", "2024-01-01", {"fields": {"summary": "old", "comment": {"comments": [_comment("early")]}}}),
        ("B-2", "2024-02-01", {"fields": {"summary": "new", "comment": {"comments": [_comment("early"), {"body": None}]}}}),
        ("B-2", "2024-02-01", {"fields": {"summary": "new", "comment": {"comments": [_comment("early"), {"body": None}]}}}),
        ("B-3", "2024-01-01", {"fields": {"description": None, "comment": {"comments": [{"author": None, "body": doc(para(text("​z")))}]}}}),
    ]
    issues = threads.issue_threads(threads.latest_issue_exports(_exports(spark, rows)))
    got = sorted(tuple(r) for r in threads.explode_comments(issues).collect())
    assert got == sorted(
        [
            ("B-1", "", "", None, None, None, None),
            ("B-2", "new", "", 0, "Ann", "early", "t1"),
            ("B-2", "new", "", 1, "Unknown", "", ""),
            ("B-3", "", "", 0, "Unknown", "​z", ""),
        ],
        key=str,
    )
    digest = {r.issue_key: (r.transcript, r.refinements) for r in threads.thread_digest(issues).collect()}
    assert digest["B-1"] == ("(no comments)", "(none — implement the ticket description as-is)")
    assert digest["B-2"] == ("[t1] Ann: early\n[] Unknown: ", "- early\n- ")


def test_deep_tree_keeps_the_issue(spark):
    tree = text("leaf")
    for _ in range(3000):
        tree = {"type": "blockquote", "content": [tree]}
    payload = '{"fields": {"description": %s, "comment": {"comments": [%s]}}}'
    nested = '{"type": "blockquote", "content": [' * 3000 + json.dumps(text("leaf")) + "]}" * 3000
    exports = _exports(spark, [("D-1", "2024-01-01", {})]).withColumn("payload", F.lit(payload % (nested, json.dumps(_comment("seen")))))
    assert threads.flatten_descriptions(exports).first().description_text == "leaf" + "\n" * 3000 == flatten_node(tree)
    (row,) = threads.explode_comments(threads.issue_threads(exports)).collect()
    assert (row.description, row.body) == ("leaf", "seen")


def test_unreadable_payload_is_reported(spark):
    # Deliberately broken JSON, made up for the test.
    exports = _exports(spark, [("E-1", "2024-01-01", {})]).withColumn("payload", F.lit('{"fields": '))
    with pytest.raises(Exception, match="issue payload can't be read"):
        threads.issue_threads(exports).collect()


def test_payloads_are_read_a_few_at_a_time(spark):
    # The first text comes out although a payload 5,000 rows on, deliberately broken for this test, can't be read.
    payload = F.when(F.col("id") < 5000, '{"fields": {"description": {"type": "text", "text": "first"}}}').otherwise("{")
    exports = spark.range(0, 5001, 1, 1).select(F.col("id").cast("string").alias("issue_key"), payload.alias("payload"))
    texts = threads.flatten_descriptions(exports).where("description_text != ''")
    assert texts.first().description_text == "first"
    with pytest.raises(Exception, match="issue payload can't be read"):
        texts.collect()


def test_merge_is_idempotent_and_order_free(spark, sf001, tmp_path):
    exports = catalog.issue_exports(spark, sf001)
    whole = sorted(tuple(r) for r in threads.latest_issue_exports(exports).collect())
    first = exports.where(F.col("exported_at") < F.lit("2024-02-15").cast("timestamp_ntz"))
    rest = exports.where(F.col("exported_at") >= F.lit("2024-02-15").cast("timestamp_ntz"))
    path = str(tmp_path / "current")
    threads.merge_issue_exports(spark, path, first)
    threads.merge_issue_exports(spark, path, rest)
    again = threads.merge_issue_exports(spark, path, exports)
    assert sorted(tuple(r) for r in again.collect()) == whole
    _one_row_per_issue(spark, path, len(whole))
    # A rerun stores nothing at all.
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "current").rglob("*") if f.is_file()}
    assert threads.merge_issue_exports(spark, path, exports).count() == len(whole)
    assert {f: f.stat().st_mtime_ns for f in (tmp_path / "current").rglob("*") if f.is_file()} == files
    threads.merge_issue_exports(spark, path, _exports(spark, [("NEW-1", "2024-03-01", {"fields": {}})]))
    _one_row_per_issue(spark, path, len(whole) + 1)


def _one_row_per_issue(spark, path, count):
    """The stored files that readers see hold every issue once."""
    stored = spark.read.parquet(f"{store.current_slot(spark, path)[1]}/rows")
    assert stored.count() == stored.select("issue_key").distinct().count() == count


def test_merge_after_a_stop_keeps_stored_issues(spark, sf001, tmp_path, monkeypatch):
    exports, path = catalog.issue_exports(spark, sf001), str(tmp_path / "current")
    threads.merge_issue_exports(spark, path, exports)
    late = _exports(spark, [("NEW-1", "2024-03-01", {"fields": {}})])
    broken = late.withColumn("payload", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        threads.merge_issue_exports(spark, path, broken)
    merged = threads.merge_issue_exports(spark, path, late)
    assert merged.count() == exports.select("issue_key").distinct().count() + 1
    _one_row_per_issue(spark, path, merged.count())
