"""Spark session setup tuned for wide feeds. Job results do not depend on these settings."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes to only a few partitions, so concurrent writers avoid a sort by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # A job over all six tables generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    If ``master`` is omitted, the value from spark-submit is used.
    """
    builder = SparkSession.builder.appName("feedmill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def with_own_settings(
    rows: DataFrame, settings: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` in a cloned session with ``settings`` applied; the original is unchanged."""
    spark = rows.sparkSession
    cloned_session = rows.sparkSession.newSession()
    inherited_settings = cloned_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_settings.get(key) != value:
            cloned_session.conf.set(key, value)
    view_name = f"feedmill_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so add a no-op filter to keep it distinct from the caller's.
    rows.filter("true").createGlobalTempView(view_name)
    try:
        yield cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
