"""Reference SQL (DuckDB dialect) for the issue-export merge, over ``issue_exports``."""

LATEST_ISSUE_EXPORTS_SQL = """
SELECT issue_key, max(exported_at) AS exported_at, arg_max(payload, exported_at) AS payload
FROM issue_exports
GROUP BY issue_key
"""
