"""Publishing and refreshing the client / day / month totals.

* :func:`publish_totals_json` writes one JSON record per totals row to a
  folder, replacing the previous publication; the serving side reads it as
  JSON lines.
* :func:`refresh_totals` recomputes the totals from staging into a new
  version folder.  Readers (:func:`read_current_totals`) only ever pick the
  newest version whose write committed, so they see the previous or the new
  contents, never a mix.  :func:`refresh_on_interval` repeats it on a fixed
  interval instead of recomputing on every read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.operators import totals
from fundlens.sources import storage

RECORD_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("dtd", T.StringType()),
    T.StructField("dtm", T.StringType()),
])


def publish_totals_json(spark: SparkSession, staged: DataFrame, out_folder: str) -> DataFrame:
    """Write the totals of ``staged`` as JSON lines to ``out_folder``; return what was published.

    The returned frame is read back from the written files (``client_id, dtd,
    dtm, record``), so it shows exactly what a reader of the folder gets.
    """
    records = totals.totals_records(totals.client_day_month_totals(staged))
    records.select("record").write.mode("overwrite").text(out_folder)
    return read_published_json(spark, out_folder)


def read_published_json(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.text(folder)
    parsed = F.from_json("value", RECORD_SCHEMA)
    return lines.select(parsed.client_id.alias("client_id"), parsed.dtd.alias("dtd"),
                        parsed.dtm.alias("dtm"), F.col("value").alias("record"))


def refresh_totals(spark: SparkSession, staged: DataFrame, store_root: str) -> str:
    """Recompute the totals into a new committed version under ``store_root``; return its path."""
    return storage.write_version(totals.client_day_month_totals(staged), store_root)


def read_current_totals(spark: SparkSession, store_root: str) -> DataFrame:
    """The newest committed totals version."""
    version = storage.latest_version(spark, store_root)
    if version is None:
        raise FileNotFoundError(f"no committed totals under {store_root}")
    return spark.read.parquet(version)


def refresh_on_interval(spark: SparkSession, staging_path: str, store_root: str,
                        interval_seconds: float, rounds: int | None = None) -> list[str]:
    """Refresh from the staging table every ``interval_seconds``; ``rounds=None`` runs until stopped."""
    written = []
    done = 0
    while rounds is None or done < rounds:
        started = time.monotonic()
        written.append(refresh_totals(spark, spark.read.parquet(staging_path), store_root))
        done += 1
        if rounds is not None and done >= rounds:
            break
        time.sleep(max(0.0, interval_seconds - (time.monotonic() - started)))
    return written
