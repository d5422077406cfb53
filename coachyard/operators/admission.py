"""Primary and foreign key validation for incoming rows.

Rows for all tables are validated together, in the format returned by
``sources.staged.classify_staged_rows``. Existing tables are scanned once for the keys that the
batch references; all subsequent joins are bounded by the batch size.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.operators.graphs import find_broken_chains
from coachyard.operators.joins import allow_skew_split
from coachyard.schema.model import Table
from coachyard.schema.tables import TABLES
from coachyard.sources.parallel import concurrently
from coachyard.sources.scratch import materialize
from coachyard.sources.staged import SOUND
from coachyard.sources.station import Station

LOADED = "LOADED"
KEY_COLUMNS = ["row_key", "table_name"]


def get_existing_keys(
    station: Station, table_names: Iterable[str], lookup_keys: DataFrame
) -> DataFrame:
    """Return the ``(row_key, table_name)`` pairs in ``lookup_keys`` that exist in the named tables.

    Rows are matched on a hash of the key, which is far cheaper than casting every key to a string.
    A hash collision is harmless: it only returns an extra existing key that was not requested.
    """
    parts = range(1, max(len(table.key) for table in TABLES.values()) + 1)
    columns = ", ".join(f"part_{n}" for n in parts)
    requested = lookup_keys.selectExpr(
        "table_name",
        *(
            f"bigint(nullif(split_part(row_key, '|', {n}), '')) AS part_{n}"
            for n in parts
        ),
    )
    existing = requested.limit(0)
    for name in sorted(set(table_names)):
        if name in station:
            key_exprs = (
                f"bigint({column}) AS part_{n}"
                for n, column in zip(parts, TABLES[name].key)
            )
            keys = station[name].selectExpr(f"'{name}' AS table_name", *key_exprs)
            existing = existing.unionByName(keys, allowMissingColumns=True)
    hash_expr = f"xxhash64(table_name, {columns}) AS digest"
    matched = existing.selectExpr("*", hash_expr).join(
        requested.selectExpr(hash_expr).distinct(), "digest"
    )
    return matched.selectExpr(f"concat_ws('|', {columns}) AS row_key", "table_name")


def check_key_constraints(
    station: Station, rows: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Set the ``outcome`` of each SOUND row to DUPLICATE_KEY, NO_PARENT or LOADED.

    ``rows`` must be unique on ``row_id`` and is read several times. On a key conflict, the existing
    row takes precedence, then the lowest ``row_id``. A parent must already exist or be loaded in
    this batch, so rejections cascade to descendants at any depth.
    """
    valid_rows = rows.filter(f"outcome = '{SOUND}'")
    parent_refs = (
        valid_rows.selectExpr("row_id", "table_name AS child_table", "inline(parents)")
        .withColumnsRenamed({"parent_key": "row_key", "parent_table": "table_name"})
        .filter("row_key IS NOT NULL")
    )
    table_names = [table.name for table in tables]
    table_names += [field.parent for table in tables for field in table.foreign_keys]
    lookup_keys = valid_rows.select(*KEY_COLUMNS).union(
        parent_refs.select(*KEY_COLUMNS)
    )
    existing = get_existing_keys(station, table_names, lookup_keys).selectExpr(
        *KEY_COLUMNS, "true AS is_stored"
    )

    # ``holder`` is the row_id retained for each key, or null if the key already exists.
    candidates = valid_rows.select(*KEY_COLUMNS, "row_id").unionByName(
        existing, allowMissingColumns=True
    )
    owner_expr = F.expr("if(any(is_stored), NULL, min(row_id)) AS holder")
    key_owners = materialize(
        candidates.groupBy(*KEY_COLUMNS)
        .agg(owner_expr)
        .selectExpr("*", "true AS is_held")
    )
    duplicates = valid_rows.join(key_owners, KEY_COLUMNS).filter(
        "holder IS DISTINCT FROM row_id"
    )

    dependencies = parent_refs.join(key_owners, KEY_COLUMNS, "left").selectExpr(
        "row_id",
        "holder AS parent_row",
        "is_held IS NULL AS is_missing",
        "child_table = table_name AS is_chained",
    )
    violations = (
        _find_key_violations(duplicates, dependencies, tables)
        .groupBy("row_id")
        .agg(F.expr("if(any(is_duplicate), 'DUPLICATE_KEY', 'NO_PARENT') AS refusal"))
    )
    outcome = F.expr(f"coalesce(nullif(outcome, '{SOUND}'), refusal, '{LOADED}')")
    return (
        rows.join(violations, "row_id", "left")
        .withColumn("outcome", outcome)
        .drop("refusal")
    )


def _find_key_violations(
    duplicates: DataFrame, dependencies: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Return ``(row_id, is_duplicate)`` for duplicate and orphan rows; a row may appear repeatedly.

    An orphan references a missing key, either directly or through other incoming rows.
    """
    max_depth = max(_dependency_depth(table, tables) for table in tables)
    self_ref_tables = [
        table for table in tables if any(f.parent == table.name for f in table.fields)
    ]
    if max_depth or self_ref_tables:
        dependencies = materialize(
            dependencies.filter("is_missing OR is_chained OR parent_row IS NOT NULL")
        )

    def propagate_orphans(orphans: DataFrame, depth: int) -> DataFrame:
        for _ in range(depth):
            rejected = orphans.distinct().selectExpr(
                "row_id AS parent_row", "true AS is_lost"
            )
            children = dependencies.join(
                allow_skew_split(rejected, "parent_row"), "parent_row", "left"
            )
            orphans = children.filter("is_missing OR is_lost").select("row_id")
        return orphans

    def check_across_tables() -> DataFrame:
        orphans = propagate_orphans(
            dependencies.filter("is_missing").select("row_id"), max_depth
        )
        duplicate_flags = duplicates.selectExpr("row_id", "true AS is_duplicate")
        return materialize(duplicate_flags.union(orphans.selectExpr("row_id", "false")))

    def check_self_references() -> DataFrame:
        # A self-referencing chain can be any length. It is valid once it reaches an existing row.
        edges = dependencies.filter("is_chained AND NOT is_missing").selectExpr(
            "row_id AS node", "coalesce(parent_row, row_id) AS parent"
        )
        orphans = find_broken_chains(edges).toDF("row_id")
        descendants = propagate_orphans(
            orphans, max(_dependency_depth(table, tables) for table in self_ref_tables)
        )
        return orphans.union(descendants).selectExpr("row_id", "false")

    checks = (
        [check_across_tables, check_self_references]
        if self_ref_tables
        else [check_across_tables]
    )
    return reduce(DataFrame.union, concurrently(dependencies.sparkSession, *checks))


def _dependency_depth(table: Table, tables: Sequence[Table]) -> int:
    """Return the maximum depth of child tables within ``tables``, ignoring self-references."""
    children = [
        t for t in tables if any(field.parent == table.name for field in t.fields)
    ]
    return max(
        (1 + _dependency_depth(t, tables) for t in children if t is not table),
        default=0,
    )
