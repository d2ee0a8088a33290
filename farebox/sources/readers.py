"""Reading the raw inputs: the trip file, the zone lookup and issue exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.schemas import ZONES

TRIPS_FILE = "yellow_tripdata.parquet"
ZONES_FILE = "taxi_zone_lookup.csv"


def read_trips(spark: SparkSession, uri: str) -> DataFrame:
    """Every column of a trips parquet file (or folder), with the file's own schema."""
    return spark.read.parquet(uri)


def read_zones(spark: SparkSession, uri: str) -> DataFrame:
    """The zone lookup with the declared schema.

    CSV input has a header and quoted strings; only an empty field is NULL, so
    the text 'N/A' stays a value. Parquet input is cast to the same schema.
    """
    if uri.lower().rstrip("/").endswith(".csv"):
        return (
            spark.read.option("header", True)
            .option("quote", '"')
            .option("nullValue", "")
            .option("emptyValue", "")
            .schema(ZONES)
            .csv(uri)
        )
    raw = spark.read.parquet(uri)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONES.fields])


def read_issue_exports(spark: SparkSession, uri: str) -> DataFrame:
    """Exported issue snapshots: issue_key, exported_at, payload (JSON text)."""
    return spark.read.parquet(uri).select("issue_key", "exported_at", "payload")


class MissingSettingsError(ValueError):
    """A source needs settings that were not given."""


def resolve_source(
    spark: SparkSession,
    mode: str,
    settings: Mapping[str, str] | None = None,
    trips_file: str = TRIPS_FILE,
    zones_file: str = ZONES_FILE,
) -> tuple[str, str]:
    """Locations of the trip file and zone lookup for a source mode.

    ``local`` and ``fixture`` read from the folders named by the ``local_dir``
    and ``fixture_dir`` settings. ``cloud`` reads from Azure Blob storage over
    ``abfss://``; it needs ``connection_string`` (with AccountName and
    AccountKey) and ``container``, and the error names every missing one.
    The account key goes into the session's Hadoop settings for the reads.
    """
    settings = dict(settings or {})
    if mode in ("local", "fixture"):
        key = "local_dir" if mode == "local" else "fixture_dir"
        _require(mode, settings, [key])
        base = settings[key].rstrip("/")
        return f"{base}/{trips_file}", f"{base}/{zones_file}"
    if mode == "cloud":
        _require(mode, settings, ["connection_string", "container"])
        parts = dict(
            p.split("=", 1) for p in settings["connection_string"].split(";") if "=" in p
        )
        account, key = parts.get("AccountName"), parts.get("AccountKey")
        if not account or not key:
            raise MissingSettingsError(
                "cloud source: connection_string must carry AccountName and AccountKey"
            )
        host = f"{account}.dfs.core.windows.net"
        spark.conf.set(f"fs.azure.account.key.{host}", key)
        base = f"abfss://{settings['container']}@{host}"
        return f"{base}/{trips_file}", f"{base}/{zones_file}"
    raise ValueError(f"unknown source mode {mode!r}; use local, fixture or cloud")


def _require(mode: str, settings: Mapping[str, str], names: list[str]) -> None:
    missing = [n for n in names if not settings.get(n)]
    if missing:
        raise MissingSettingsError(f"{mode} source requires " + " and ".join(missing) + " to be set")
