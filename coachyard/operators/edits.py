"""Insert, update, upsert and delete for any declared table, subject to its constraints.

Nothing is modified in place. Each operator returns the new table state along with an outcome for
every input row or key. The target table is always on the left side of joins with the batch, so a
small batch is broadcast and the table is not shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.times import DatetimeLike, to_datetime
from coachyard.operators.admission import LOADED, check_key_constraints
from coachyard.operators.changes import to_change_records, to_row_images
from coachyard.operators.integrity import exceeds_size_sql, is_missing
from coachyard.schema.model import Field, Table
from coachyard.schema.tables import TABLES
from coachyard.sources.scratch import materialize
from coachyard.sources.staged import SOUND
from coachyard.sources.station import Station


class EditResult(NamedTuple):
    """The result of an edit. ``changes`` holds the affected rows as change records for auditing."""

    table: DataFrame
    verdicts: DataFrame
    rejects: DataFrame
    changes: DataFrame


def apply_defaults(rows: DataFrame, table: Table, run_time: DatetimeLike) -> DataFrame:
    """Add missing columns with their default values, or null. Explicit nulls are preserved."""
    input_columns = set(rows.columns)
    now = to_datetime(run_time)
    missing_fields = [
        field for field in table.fields if field.name not in input_columns
    ]
    defaults = (
        f"{f.type.convert(f.default_literal(now))} AS {f.name}" for f in missing_fields
    )
    return rows.selectExpr("*", *defaults)


def row_outcome_sql(table: Table, columns: Sequence[str]) -> str:
    """Build SQL that returns the first constraint violation in the typed ``columns``, or SOUND."""
    fields = [table[name] for name in columns]
    size_checks = [exceeds_size_sql(field) for field in fields]
    null_checks = [is_missing(field) for field in fields if field.required]
    cast_exprs = {f.name: f"try_cast({f.name} AS {f.type.spark_type})" for f in fields}
    return f"""
        CASE WHEN {" OR ".join(size_checks)} THEN 'MISFIT'
             WHEN {" OR ".join(null_checks) or "false"} THEN 'NULL_VALUE'
             WHEN {table.breaks_check(cast_exprs)} THEN 'CHECK_FAILED'
             ELSE '{SOUND}' END"""


def insert_rows(
    station: Station, table: Table, rows: DataFrame, run_time: DatetimeLike
) -> EditResult:
    """Insert the typed rows that satisfy all constraints, keeping the lowest ``row_id`` per key.

    ``rows`` has a unique ``row_id`` and any subset of the table's columns. The resulting table
    flags new rows in an ``inserted`` column.
    """
    keys = table.keys_as_text()
    keyed = (
        apply_defaults(rows, table, run_time)
        .selectExpr(
            "row_id",
            *_schema_cast_exprs(table),
            f"{row_outcome_sql(table, table.columns)} AS outcome",
        )
        .selectExpr(
            "*",
            f"'{table.name}' AS table_name",
            f"{keys.own} AS row_key",
            f"{keys.parents} AS parents",
        )
    )
    verdicts = check_key_constraints(station, materialize(keyed), [table]).drop(
        "row_key", "parents"
    )
    inserted = verdicts.filter(f"outcome = '{LOADED}'")
    result = inserted.selectExpr(*table.columns, "true AS inserted")
    if table.name in station:
        result = (
            station[table.name].selectExpr("*", "false AS inserted").unionByName(result)
        )
    rejects = verdicts.filter(f"outcome != '{LOADED}'")
    return EditResult(
        result, verdicts, rejects, to_change_records(inserted, table, "INSERT")
    )


def update_rows(
    station: Station,
    table: Table,
    updates: DataFrame,
    assign: Sequence[str] = (),
    increment: Sequence[str] = (),
) -> EditResult:
    """Set the ``assign`` columns and add to the ``increment`` columns, given one update per key.

    The outcome is NOT_FOUND, UPDATED, or REJECTED with a ``reason`` if an updated column would
    violate a constraint. Violations in the row's other columns do not block the update.
    """
    update_columns = [*assign, *increment]
    if not update_columns or not set(update_columns) <= set(table.attributes):
        raise ValueError(
            f"name columns of {table.name} outside its primary key, not {update_columns}"
        )
    if table.name == "trips" and "trip_status" in update_columns:
        raise ValueError(
            "trip_status changes only through requests, which apply its rules"
        )

    def new_value_sql(name: str) -> str:
        if name in increment:
            return f"old_row.{name} + cast(edit.{name} AS decimal(26,6))"
        return f"edit.{name}" if name in assign else f"old_row.{name}"

    passthrough_columns = [
        name for name in updates.columns if name not in table.attributes
    ]
    proposed = (
        updates.selectExpr(
            *passthrough_columns, f"struct({', '.join(update_columns)}) AS edit"
        )
        .join(_get_before_images(station, table, updates), table.key, "left")
        .selectExpr(
            *passthrough_columns,
            "old_row",
            *(f"{new_value_sql(c)} AS {c}" for c in table.attributes),
        )
        .selectExpr(
            "*",
            f"nullif({row_outcome_sql(table, update_columns)}, '{SOUND}') AS reason",
        )
    )
    for field in table.foreign_keys:
        if field.name in update_columns:
            proposed = _reject_orphans(proposed, field, station)
    verdicts = materialize(
        proposed.selectExpr(
            *passthrough_columns,
            """CASE WHEN old_row IS NULL THEN 'NOT_FOUND' WHEN reason IS NOT NULL THEN 'REJECTED'
               ELSE 'UPDATED' END AS outcome""",
            "if(old_row IS NULL, NULL, reason) AS reason",
            "old_row",
            f"""if(old_row IS NOT NULL AND reason IS NULL,
                   struct({', '.join(_schema_cast_exprs(table, table.attributes))}), old_row) AS new_row""",
        )
    )
    updated = verdicts.filter("outcome = 'UPDATED'")
    unchanged = station[table.name].join(updated, table.key, "left_anti")
    return EditResult(
        unchanged.unionByName(updated.select(*table.key, "new_row.*")),
        verdicts,
        verdicts.filter("outcome != 'UPDATED'").drop("old_row", "new_row"),
        updated.selectExpr(
            *table.key, "'UPDATE' AS trans_action", "old_row", "new_row"
        ),
    )


def upsert_rows(station: Station, table: Table, rows: DataFrame) -> DataFrame:
    """Upsert validated rows, one per key, into a table. Each result row has an ``outcome``."""
    joined = to_row_images(rows, table, "new_row").join(
        _get_before_images(station, table, rows), table.key, "left"
    )
    merged = joined.selectExpr(
        *table.key,
        "new_row.*",
        """CASE WHEN old_row IS NULL THEN 'INSERTED' WHEN old_row <=> new_row THEN 'UNCHANGED'
           ELSE 'UPDATED' END AS outcome""",
    )
    unchanged = station[table.name].join(rows, table.key, "left_anti")
    return unchanged.selectExpr("*", "'UNCHANGED' AS outcome").unionByName(merged)


def delete_rows(station: Station, table: Table, keys: DataFrame) -> EditResult:
    """Delete rows by key, unless child rows in the station reference them (ON DELETE RESTRICT).

    The outcome is NOT_FOUND, HAS_CHILDREN or DELETED. For each foreign key that references this
    table, ``verdicts`` has a child row count in a column named ``<child table>_<child column>``.
    """
    keys = materialize(keys.select(*table.key).distinct())
    candidates = keys.join(_get_before_images(station, table, keys), table.key, "left")
    count_columns = []
    for child in TABLES.values():
        for field in child.foreign_keys:
            if field.parent == table.name and child.name in station:
                count_column = f"{child.name}_{field.name}"
                counts = _count_child_rows(station, child, field, keys).toDF(
                    *table.key, count_column
                )
                candidates = candidates.join(counts, table.key, "left").fillna(
                    0, [count_column]
                )
                count_columns.append(count_column)
    verdicts = materialize(
        candidates.selectExpr(
            "*",
            f"""CASE WHEN old_row IS NULL THEN 'NOT_FOUND'
                WHEN {' + '.join(count_columns) or 0} > 0 THEN 'HAS_CHILDREN'
                ELSE 'DELETED' END AS outcome""",
        )
    )
    deleted = verdicts.filter("outcome = 'DELETED'").select(*table.key, "old_row.*")
    return EditResult(
        station[table.name].join(deleted, table.key, "left_anti"),
        verdicts.drop("old_row"),
        verdicts.filter("outcome != 'DELETED'").drop("old_row"),
        to_change_records(deleted, table, "DELETE"),
    )


def _schema_cast_exprs(table: Table, columns: Sequence[str] | None = None) -> list[str]:
    return [
        f"try_cast({c} AS {table[c].type.spark_type}) AS {c}"
        for c in columns or table.columns
    ]


def _get_before_images(station: Station, table: Table, keys: DataFrame) -> DataFrame:
    existing = station[table.name].join(keys.select(*table.key), table.key, "left_semi")
    return to_row_images(existing, table, "old_row")


def _reject_orphans(rows: DataFrame, field: Field, station: Station) -> DataFrame:
    parents = station[field.parent].selectExpr(
        f"{TABLES[field.parent].key[0]} AS _parent"
    )
    orphan_reason = F.expr(
        f"if({field.name} IS NOT NULL AND _parent IS NULL, 'NO_PARENT', NULL)"
    )
    joined = rows.join(parents, F.col(field.name) == F.col("_parent"), "left")
    return joined.withColumn("reason", F.coalesce("reason", orphan_reason)).drop(
        "_parent"
    )


def _count_child_rows(
    station: Station, child: Table, field: Field, keys: DataFrame
) -> DataFrame:
    (key,) = keys.columns
    children = station[child.name]
    if child.name == field.parent:
        children = children.filter(f"{field.name} != {key}")
    parent_refs = children.selectExpr(f"{field.name} AS {key}")
    return parent_refs.groupBy(key).count().join(keys, key)
