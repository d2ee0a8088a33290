"""The table store: raw tables, marts and reports as parquet folders.

Tables that belong together form a set: ``nyc_tlc`` (raw), ``marts`` and each
report. A set's folder has two slots, ``a`` and ``b``. A new version is written
whole into the slot that readers don't use, and then the next generation number
into the slot's marker, which turns them to it. A job that stops part-way
therefore leaves the previous version in place, and a rerun replaces the
unfinished one. A reader has until the next replacement but one to finish.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_NAMESPACE = "nyc_tlc"
MARTS_NAMESPACE = "marts"
MART_NAMES = ["mart_trip_summary", "mart_daily_kpis", "mart_hourly_patterns", "mart_payment_mix"]
STORE_SETTING = "farebox.store.dir"
_MARKER = "_generation"


class StoreNotFoundError(FileNotFoundError):
    """No marts have been built under this store root."""


class MartNotFoundError(FileNotFoundError):
    """The store exists but lacks the requested mart."""


def store_root(spark: SparkSession, root: str | None = None) -> str:
    """The store root: the argument, else the session's ``farebox.store.dir``,
    else the session's warehouse folder."""
    root = root or spark.conf.get(STORE_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def scoped_root(spark: SparkSession, *inputs: str) -> str:
    """A store folder dedicated to one set of input locations, so stores built
    from different inputs never overwrite each other."""
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:12]
    return f"{store_root(spark)}/farebox-{digest}"


def table_path(root: str, namespace: str, name: str) -> str:
    """Folder of table ``name`` in ``namespace`` under ``root``."""
    return f"{root.rstrip('/')}/{namespace}/{name}"


def current_slot(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Generation and path of the version that readers see; None before the first."""
    found = []
    for slot in (f"{folder.rstrip('/')}/{name}" for name in ("a", "b")):
        path, files = hadoop_path(spark, f"{slot}/{_MARKER}")
        if files.exists(path):
            stream = files.open(path)
            number = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            # A marker whose writing was cut short ends without a line break.
            if number.endswith("\n"):
                found.append((int(number), slot))
    return max(found, default=None)


def replace_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> None:
    """Replace a set of tables as one. The tables are independent, so they are
    written by concurrent Spark jobs that share the executors."""
    generation, current = current_slot(spark, folder) or (0, "")
    slot = f"{folder.rstrip('/')}/{'b' if current.endswith('/a') else 'a'}"
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        list(pool.map(lambda item: item[1].write.mode("overwrite").parquet(f"{slot}/{item[0]}"), tables.items()))
    path, files = hadoop_path(spark, f"{slot}/{_MARKER}")
    marker = files.create(path, True)
    marker.writeBytes(f"{generation + 1}\n")
    marker.close()


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole."""
    replace_tables(df.sparkSession, path, {"rows": df})


def write_partitions(df: DataFrame, path: str, column: str, order: Sequence[Column] = (), keep_others: bool = True) -> None:
    """Write ``df`` to the table at ``path``, one folder for each value of ``column``,
    sorted by ``order`` within.

    Folders of values that ``df`` doesn't have stay as they are, unless
    ``keep_others`` is off. A write that stops part-way is mended by repeating it.
    """
    mode = "dynamic" if keep_others else "static"
    # One task writes all of a folder's rows, in one file.
    rows = df.repartition(column).sortWithinPartitions(column, *order)
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(column).parquet(path)


def read_table(spark: SparkSession, path: str, name: str = "rows") -> DataFrame:
    """A stored table, or table ``name`` of a stored set."""
    current = current_slot(spark, path)
    if not current:
        raise StoreNotFoundError(f"nothing is stored under {path}")
    return spark.read.parquet(f"{current[1]}/{name}")


def load_raw(spark: SparkSession, trips: DataFrame, zones: DataFrame, target: str) -> DataFrame:
    """Replace the raw ``yellow_trips`` and ``taxi_zones`` tables under ``target``
    with copies of the inputs (no filter, cast or de-duplication) and return
    their row counts read back from the store."""
    replace_tables(spark, f"{target.rstrip('/')}/{RAW_NAMESPACE}", {"yellow_trips": trips, "taxi_zones": zones})
    stored_trips, stored_zones = read_raw(spark, target)
    return raw_row_counts({"yellow_trips": stored_trips, "taxi_zones": stored_zones})


def read_raw(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """The stored raw trip and zone tables."""
    folder = f"{target.rstrip('/')}/{RAW_NAMESPACE}"
    return read_table(spark, folder, "yellow_trips"), read_table(spark, folder, "taxi_zones")


def raw_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (every row, repeats included)."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_marts(spark: SparkSession, marts: dict[str, DataFrame], target: str) -> DataFrame:
    """Store all marts as one set and return their row counts, read back."""
    replace_tables(spark, f"{target.rstrip('/')}/{MARTS_NAMESPACE}", marts)
    return raw_row_counts(read_marts(spark, target, list(marts)))


def read_marts(spark: SparkSession, target: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Open stored marts. A store without a build raises StoreNotFoundError; a
    missing mart raises MartNotFoundError."""
    out = {}
    for name in names or MART_NAMES:
        try:
            out[name] = read_table(spark, f"{target.rstrip('/')}/{MARTS_NAMESPACE}", name)
        except AnalysisException as exc:
            raise MartNotFoundError(f"mart {name} is missing from {target}") from exc
    return out


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose tables (for example the marts from ``read_marts``) to SQL as
    session-scoped temporary views under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def checkpoint_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or the
    folder given to ``SparkContext.setCheckpointDir``, else one in the warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints").rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path and the file system that holds it, for any storage."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a parquet table in the cluster's shared checkpoint
    folder (``spark.checkpoint.dir``) and read it back, so later stages
    survive lost executors without recomputing it from the input files. The
    table goes when the session's JVM ends.

    Writing a table runs the plan once; ``DataFrame.checkpoint`` would run it
    twice (once to count, once to write) unless it were also cached.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_folder(spark)}/farebox-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path, files = hadoop_path(spark, folder)
    files.deleteOnExit(path)
    return spark.read.parquet(folder)
