"""A combined report of all constraint violations in a station's stored tables."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from coachyard.operators.integrity import (
    find_rule_violations,
    find_duplicate_keys,
    find_orphans,
)
from coachyard.schema.model import Table
from coachyard.schema.tables import TABLES
from coachyard.sources.station import Station


def check_stored_tables(spark: SparkSession, source: str) -> DataFrame:
    """Validate every table in an export or job output folder against its declared constraints.

    Returns ``(table_name, rule, row_key)``, with rules such as ``NEGATIVE price``. A foreign key is
    checked only if the folder contains its parent table.
    """
    station = Station.open(spark, source)
    violations = (
        invalid_rows.selectExpr(f"'{name}'", rule_expr, table.key_text)
        for name, table in TABLES.items()
        if name in station
        for rule_expr, invalid_rows in _find_violations(station, table)
    )
    return reduce(DataFrame.union, violations).toDF("table_name", "rule", "row_key")


def _find_violations(station: Station, table: Table) -> Iterator[tuple[str, DataFrame]]:
    df = station[table.name]
    yield "rule", find_rule_violations(df, table)
    yield "'DUPLICATE_KEY'", find_duplicate_keys(df, table)
    for field in table.foreign_keys:
        if field.parent in station:
            parent_keys = station[field.parent].select(*TABLES[field.parent].key)
            yield f"'NO_PARENT {field.name}'", find_orphans(df, field, parent_keys)
