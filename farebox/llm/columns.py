"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that a result is about to add."""
    taken = {name.lower() for name in names}
    return df.select(*(df[f"`{c}`"] for c in df.columns if c.lower() not in taken))


def free_name(df: DataFrame, name: str) -> str:
    """A column name based on ``name`` that ``df`` does not use."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def map_texts(df: DataFrame, function, schema) -> DataFrame:
    """``mapInArrow`` for rows with whole texts or pages.

    Spark sends 10,000 rows at once, which is far too many long texts for a
    small executor, so this lowers the session's ``maxRecordsPerBatch``.
    """
    conf = df.sparkSession.conf
    rows = int(conf.get(_BATCH_SETTING))
    if not 0 < rows <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    return df.mapInArrow(function, schema)
