"""Integrity checks that validate typed rows against the schema's constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.schema.column_types import Text
from coachyard.schema.model import Field, Table

# These tables grow with sales, and their keys compress so well that Spark underestimates them.
NEVER_BROADCAST = ("tickets", "bookings", "payments")


def is_missing(field: Field) -> str:
    """Return a SQL predicate that matches null values and empty strings."""
    if isinstance(field.type, Text):
        return f"nullif(string({field.name}), '') IS NULL"
    return f"{field.name} IS NULL"


def exceeds_size_sql(field: Field) -> str:
    """Return a SQL predicate that matches values exceeding the field's declared size."""
    return f"({field.name} IS NOT NULL AND NOT {field.type.fits(field.name)})"


def find_rule_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return each row once per row-level ``rule`` it violates, using a single scan."""
    checks = {f"NULL_VALUE {f.name}": is_missing(f) for f in table.fields if f.required}
    checks |= {f"MISFIT {f.name}": exceeds_size_sql(f) for f in table.fields}
    checks |= {
        f"NEGATIVE {f.name}": f"{f.name} < 0" for f in table.fields if f.non_negative
    }
    if table.check:
        checks["CHECK_FAILED"] = f"NOT ({table.check.condition()})"
    violations_sql = ", ".join(
        f"if({predicate}, '{rule}', NULL)" for rule, predicate in checks.items()
    )
    return (
        df.filter(" OR ".join(checks.values()))
        .selectExpr("*", f"explode(array({violations_sql})) AS rule")
        .filter("rule IS NOT NULL")
    )


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return the primary keys that appear in more than one row."""
    return df.groupBy(*table.key).count().filter("count > 1")


def find_orphans(df: DataFrame, field: Field, parent_keys: DataFrame) -> DataFrame:
    """Return rows whose non-null foreign key is missing from the single-column ``parent_keys``."""
    parents = parent_keys.toDF("_parent")
    if field.parent in NEVER_BROADCAST:
        parents = parents.hint("merge")
    children = df.filter(f"{field.name} IS NOT NULL")
    return children.join(parents, F.expr(f"{field.name} = _parent"), "left_anti")
