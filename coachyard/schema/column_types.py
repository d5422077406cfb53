"""Column types and their rules for parsing and validating raw strings.

The methods take and return SQL expressions. A loader applies them to more than a hundred columns
at once, and SQL strings are far cheaper to build than the equivalent ``Column`` trees.
"""

from dataclasses import dataclass

# Accepted formats for raw values. Dates are day/month/year, with an optional 24-hour time.
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
TIMESTAMP_PATTERN = (
    r"[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?"
)


def _full_match_sql(raw: str, pattern: str) -> str:
    return rf"({raw} RLIKE r'\A{pattern}\z')"


class ColumnType:
    """A Spark type with a size limit from the data model."""

    spark_type: str

    def convert(self, raw: str) -> str:
        """Return SQL that casts a well-formed string to the Spark type, or to null on failure."""
        return f"try_cast({raw} AS {self.spark_type})"

    def fits(self, value: str) -> str:
        """Return SQL that checks whether a non-null value is within the declared size."""
        return f"(try_cast({value} AS {self.spark_type}) IS NOT NULL)"

    def problem(self, raw: str) -> str:
        """Return SQL for a non-null string's validation error code, which is null if valid."""
        raise NotImplementedError


class _Numeric(ColumnType):
    form = INTEGER_PATTERN

    def problem(self, raw: str) -> str:
        return (
            f"CASE WHEN NOT {_full_match_sql(raw, self.form)} THEN 'BAD_FORMAT' "
            f"WHEN NOT {self.fits(raw)} THEN 'OUT_OF_RANGE' END"
        )


@dataclass(frozen=True)
class Identifier(_Numeric):
    """A signed 64-bit key."""

    spark_type = "bigint"


@dataclass(frozen=True)
class Integer(_Numeric):
    """An integer of at most nine digits."""

    digits: int
    spark_type = "int"

    def fits(self, value: str) -> str:
        return f"(try_cast({value} AS decimal({self.digits},0)) IS NOT NULL)"


@dataclass(frozen=True)
class Amount(_Numeric):
    """A decimal, rounded half away from zero to ``scale`` before its precision is checked."""

    precision: int
    scale: int = 2
    form = DECIMAL_PATTERN

    @property
    def spark_type(self) -> str:
        return f"decimal({self.precision},{self.scale})"


@dataclass(frozen=True)
class Text(ColumnType):
    """A string of at most ``length`` code points, stored without normalization."""

    length: int
    spark_type = "string"

    def fits(self, value: str) -> str:
        return f"(length({value}) <= {self.length})"

    def problem(self, raw: str) -> str:
        return f"CASE WHEN NOT {self.fits(raw)} THEN 'TOO_LONG' END"


@dataclass(frozen=True)
class Timestamp(ColumnType):
    """A wall-clock date and time, without a time zone."""

    spark_type = "timestamp_ntz"

    def convert(self, raw: str) -> str:
        day, month, year = (
            f"substr({raw}, {pos}, {n})" for pos, n in ((1, 2), (4, 2), (7, 4))
        )
        return super().convert(
            f"concat({year}, '-', {month}, '-', {day}, substr({raw}, 11))"
        )

    def problem(self, raw: str) -> str:
        is_malformed = f"NOT {_full_match_sql(raw, TIMESTAMP_PATTERN)} OR {self.convert(raw)} IS NULL"
        return f"CASE WHEN {is_malformed} THEN 'BAD_FORMAT' END"
