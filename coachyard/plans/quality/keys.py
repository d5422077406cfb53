"""Primary and foreign key checks on the stored and staged rows of every table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import RUN_TIME
from coachyard.operators.admission import KEY_COLUMNS, get_existing_keys
from coachyard.operators.integrity import find_orphans
from coachyard.operators.joins import allow_skew_split
from coachyard.plans.quality.values import STAGED_ORIGIN_EXPRS, stored_origin_exprs
from coachyard.schema.model import Field, Table
from coachyard.schema.tables import DECLARED_TABLES, TABLES
from coachyard.sources.scratch import materialize
from coachyard.sources.staged import (
    ensure_parallelism,
    explode_staged_fields,
    extract_staged_keys,
)
from coachyard.sources.station import Station

FOREIGN_KEYS = [
    (table, field) for table in DECLARED_TABLES for field in table.foreign_keys
]


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find staged primary keys that duplicate the key of a stored row or another staged row."""
    station = Station.open(spark, source)
    staged_keys = materialize(
        extract_staged_keys(ensure_parallelism(station["staged_rows"]), RUN_TIME)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count_distinct("row_id").alias("staged_count"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    stored_keys = get_existing_keys(
        station, (table.name for table in DECLARED_TABLES), staged_keys
    )
    return (
        staged_keys.join(stored_keys.groupBy(*KEY_COLUMNS).count(), KEY_COLUMNS, "left")
        .selectExpr(
            "table_name",
            "row_key",
            "zeroifnull(count) AS stored_count",
            "staged_count",
            "first_row_id",
        )
        .filter("stored_count + staged_count > 1")
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find stored and staged rows whose foreign key matches no stored or staged parent row."""
    station = Station.open(spark, source)
    staged_rows = ensure_parallelism(station["staged_rows"])
    key_values = materialize(
        explode_staged_fields(
            staged_rows, RUN_TIME, lambda field: field.key or field.parent
        )
        .filter("text IS NOT NULL AND problem IS NULL")
        .withColumn("id", F.expr("try_cast(text AS bigint)"))
        .select("row_id", "table_name", "column_name", "is_key", "parent_table", "id")
    )
    staged_keys = key_values.filter("is_key").selectExpr(
        "id", "table_name AS parent_table"
    )
    stored_orphans = (
        _find_stored_orphans(station, table, field, staged_keys)
        for table, field in FOREIGN_KEYS
        if table.name in station
    )
    staged_orphans = _find_staged_orphans(
        station, key_values.filter("parent_table IS NOT NULL"), staged_keys
    )
    return reduce(DataFrame.union, stored_orphans, staged_orphans)


def _find_staged_orphans(
    station: Station, foreign_keys: DataFrame, staged_keys: DataFrame
) -> DataFrame:
    referenced_keys = foreign_keys.selectExpr(
        "string(id) AS row_key", "parent_table AS table_name"
    )
    stored_keys = get_existing_keys(
        station, (field.parent for _, field in FOREIGN_KEYS), referenced_keys
    )
    parent_keys = staged_keys.union(
        stored_keys.selectExpr("bigint(row_key)", "table_name")
    ).distinct()
    return (
        foreign_keys.join(
            allow_skew_split(parent_keys, "id"), ["id", "parent_table"], "left_anti"
        )
        .selectExpr(
            "table_name", "column_name", *STAGED_ORIGIN_EXPRS, "id AS missing_id"
        )
        .distinct()
    )


def _find_stored_orphans(
    station: Station, table: Table, field: Field, staged_keys: DataFrame
) -> DataFrame:
    parent_keys = staged_keys.filter(f"parent_table = '{field.parent}'").select("id")
    if field.parent in station:
        parent_keys = parent_keys.union(
            station[field.parent].select(*TABLES[field.parent].key)
        )
    return find_orphans(station[table.name], field, parent_keys).selectExpr(
        f"'{table.name}'", f"'{field.name}'", *stored_origin_exprs(table), field.name
    )
