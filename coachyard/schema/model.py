"""Classes for declaring table schemas and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from coachyard.schema.column_types import ColumnType

# Sentinel column default that resolves to midnight on the run date.
TODAY = "<today>"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a raw string; ``parent`` names the referenced table."""

    name: str
    type: ColumnType
    key: bool = False
    required: bool = True
    non_negative: bool = False
    default: str | None = None
    parent: str | None = None

    def default_literal(self, run_time: datetime) -> str:
        """Return the default as a SQL string literal, or a SQL null if there is no default."""
        value = f"{run_time:%d/%m/%Y}" if self.default == TODAY else self.default
        return "string(NULL)" if value is None else f"'{value}'"


@dataclass(frozen=True)
class CheckConstraint:
    """A multi-column SQL check with ``{column}`` placeholders. A null result passes the check."""

    columns: tuple[str, ...]
    template: str

    def condition(self, **column_exprs: str) -> str:
        """Render the SQL condition, substituting any given expressions for their columns."""
        return self.template.format(
            **{name: column_exprs.get(name, name) for name in self.columns}
        )


class KeyExpressions(NamedTuple):
    """SQL expressions for a row's keys, in a format common to all tables.

    ``own`` is the ``|``-delimited primary key, or null if any key column is null. ``parents`` is an
    array with one ``(parent_table, parent_key)`` per foreign key.
    """

    own: str
    parents: str


class Table:
    """A table definition. ``first_id`` is the lowest key that jobs may generate for it."""

    def __init__(
        self,
        name: str,
        *fields: Field,
        check: CheckConstraint | None = None,
        first_id: int = 1,
    ) -> None:
        self.name = name
        self.fields = fields
        self.check = check
        self.first_id = first_id

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return [field.name for field in self.fields if field.key]

    @property
    def attributes(self) -> list[str]:
        """The columns that are not part of the primary key."""
        return [field.name for field in self.fields if not field.key]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def key_text(self) -> str:
        """The SQL expression for a typed row's primary key as a string."""
        return self.keys_as_text().own

    def keys_as_text(
        self, column_exprs: Mapping[str, str] | None = None
    ) -> KeyExpressions:
        """Return SQL for a typed row's keys as strings, with any ``column_exprs`` substituted."""
        casts = {
            name: f"string({(column_exprs or {}).get(name, name)})"
            for name in self.columns
        }
        primary_key = " || '|' || ".join(casts[name] for name in self.key)
        fk_structs = ", ".join(
            f"struct('{f.parent}', {casts[f.name]})" for f in self.foreign_keys
        )
        fk_array_type = "array<struct<parent_table string, parent_key string>>"
        return KeyExpressions(
            primary_key, f"cast(array({fk_structs}) AS {fk_array_type})"
        )

    def breaks_check(self, column_exprs: Mapping[str, str]) -> str:
        """Return SQL that is true if any column in ``column_exprs`` violates a check constraint."""
        violations = [
            f"{expr} < 0"
            for name, expr in column_exprs.items()
            if self[name].non_negative
        ]
        if self.check and column_exprs.keys() & self.check.columns:
            violations.append(f"NOT ({self.check.condition(**column_exprs)})")
        return " OR ".join(violations) or "false"

    def ddl(self, columns: list[str] | None = None) -> str:
        return ", ".join(
            f"{name} {self[name].type.spark_type}" for name in columns or self.columns
        )
