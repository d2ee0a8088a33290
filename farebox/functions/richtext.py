"""Plain text of the issue tracker's rich-text trees.

A tree node is ``{"type", "text"?, "attrs"?, "content"?: [node]}`` of any
depth, so this is the one place where Python runs per value: a small
iterative walk inside a row-wise UDF.

Rules: a missing, NULL or empty node gives ''. ``text`` gives its text;
``hardBreak`` a newline; ``mention`` and ``emoji`` give ``attrs.text`` when
non-empty, else ``attrs.shortName``, else ''. Any other node concatenates its
children; then ``listItem`` adds '- ' before and a newline after, and
``paragraph``, ``heading``, ``codeBlock`` and ``blockquote`` add a newline.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLOCKS = ("paragraph", "heading", "codeBlock", "blockquote")

# Ship this module's code with the UDF instead of importing it on executors,
# so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flatten_node(root) -> str:
    """Flatten one parsed node (dict, or None) without recursion."""
    out: list[str] = []
    stack: list = [root]
    while stack:
        item = stack.pop()
        if isinstance(item, tuple):  # literal text scheduled after children
            out.append(item[0])
            continue
        if not isinstance(item, dict) or not item:
            continue
        kind = item.get("type")
        if kind == "text":
            out.append(_as_text(item.get("text")))
        elif kind == "hardBreak":
            out.append("\n")
        elif kind in ("mention", "emoji"):
            attrs = item.get("attrs")
            attrs = attrs if isinstance(attrs, dict) else {}
            out.append(_as_text(attrs.get("text")) or _as_text(attrs.get("shortName")))
        else:
            children = item.get("content")
            children = children if isinstance(children, list) else []
            if kind == "listItem":
                out.append("- ")
                stack.append(("\n",))
            elif kind in _BLOCKS:
                stack.append(("\n",))
            stack.extend(reversed(children))
    return "".join(out)


def _as_text(value) -> str:
    return value if isinstance(value, str) else ""


def flat_issue(payload: str | None) -> str:
    """An issue's payload as shallow JSON: summary, description and comments with
    plain texts. A payload that isn't JSON is an error."""
    try:
        issue = json.loads(payload or "{}")
    except (ValueError, RecursionError) as error:
        raise ValueError(f"issue payload can't be read ({error}): {payload[:200]}") from error
    fields = _as_dict(_as_dict(issue).get("fields"))
    comments = _as_dict(fields.get("comment")).get("comments")
    description = flatten_node(fields.get("description"))
    flat = {"summary": _as_text(fields.get("summary")), "description": description.strip(), "description_text": description}
    if isinstance(comments, list):
        flat["comments"] = [_flat_comment(_as_dict(c)) for c in comments]
    return json.dumps(flat)


def _flat_comment(comment: dict) -> dict:
    author = _as_dict(comment.get("author")).get("displayName")
    # str.strip() removes Unicode whitespace (no-break space included) but
    # keeps a zero-width space, as the export format expects.
    body = flatten_node(comment.get("body")).strip()
    return {"author": author if isinstance(author, str) else "Unknown", "body": body, "created": _as_text(comment.get("created"))}


def _as_dict(value) -> dict:
    return value if isinstance(value, dict) else {}


FLAT_ISSUE = (
    "summary string, description string, description_text string, "
    "comments array<struct<author: string, body: string, created: string>>"
)


# Payloads can be long. Without Arrow, Spark hands them over about a hundred at a
# time, so a worker never holds an Arrow batch of ten thousand.
_flatten_issue_udf = F.udf(flat_issue, T.StringType(), useArrow=False)


def flatten_issue(payload: Column) -> Column:
    """The payload as JSON text of the schema ``FLAT_ISSUE``."""
    return _flatten_issue_udf(payload)
