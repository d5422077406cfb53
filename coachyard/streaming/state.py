"""Persist state between micro-batches as tables in the stream's own releases.

State is committed together with the corresponding output rows and is joined using ordinary batch
operators, which aggregate before they shuffle and can split a hot key. Spark's streaming
``dropDuplicates`` would send every duplicate of a row to one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.sources.releases import Release
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

# A state table grows by one part per batch and is compacted into a single part at this threshold.
PARTS_BEFORE_COMPACTION = 32


def has_state_table(station: Station, name: str) -> bool:
    """Return whether an earlier batch of this stream wrote the table."""
    return name in station.files and bool(station.files[name].own)


def filter_to_key_range(
    history_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a history table to rows between the batch's minimum and maximum key.

    History tables are roughly sorted by key, so the scan skips most of their files.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return history_df.filter(F.col(key).between(min_key, max_key))


def lookup_history(history_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return history rows whose key appears in the batch. Assumes one history row per key."""
    return filter_to_key_range(history_df, batch_df, key).join(
        batch_df.select(key).distinct(), key
    )


def unseen(station: Station, batch_df: DataFrame, key: str, name: str) -> DataFrame:
    """Return batch rows whose key is not in the table ``name``. Assumes one batch row per key."""
    materialized_df = materialize(batch_df, session=station.spark)
    if name not in station:
        return materialized_df
    return materialize(
        materialized_df.join(
            lookup_history(station[name], materialized_df, key), key, "left_anti"
        )
    )


def append_history(release: Release, name: str, df: DataFrame, key: str) -> None:
    """Append rows to a history table that is read with ``lookup_history``."""
    release.append(name, df, merge_by=key)


def deduplicate_batch(
    release: Release, batch_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Return the batch's ``unseen`` rows and record their keys in the table ``name``."""
    new_rows_df = unseen(release.station, batch_df, key, name)
    append_history(release, name, new_rows_df.select(key), key)
    return new_rows_df


def upsert_state(
    release: Release, name: str, updates_df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert rows by key into a state table that is read with ``get_latest_state``."""
    release.append(
        name, updates_df.withColumn("batch", F.lit(release.number).cast("bigint"))
    )
    if len(release.station.files[name].own) >= PARTS_BEFORE_COMPACTION:
        compacted_df = get_latest_state(release.station, name, keys)
        release.replace(
            name, compacted_df.withColumn("batch", F.lit(release.number).cast("bigint"))
        )


def get_latest_state(
    station: Station, name: str, keys: Sequence[str], among: DataFrame | None = None
) -> DataFrame:
    """Return the latest row per key in a state table, optionally limited to the keys in ``among``."""
    updates_df = station.written(name)
    if among is not None:
        updates_df = updates_df.join(among.select(*keys).distinct(), list(keys))
    if len(station.files[name].own) == 1:
        return updates_df.drop("batch")
    value_columns = [
        column for column in updates_df.columns if column not in (*keys, "batch")
    ]
    latest_df = updates_df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), "batch").alias("latest")
    )
    return latest_df.select(*keys, "latest.*")
