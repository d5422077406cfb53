"""Parse raw staged rows into the declared table schemas.

Each staged row has a table name and a JSON payload that maps column names to strings. Rows for all
tables are cast and validated in a single pass, without a shuffle, using expressions generated from
the table definitions.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.times import DatetimeLike, to_datetime
from coachyard.schema.model import Field, Table
from coachyard.schema.tables import DECLARED_TABLES
from coachyard.sources.station import Station

SOUND = "SOUND"
QUARANTINE_COLUMNS = ["row_id", "table_name", "payload", "outcome"]

# Spark's JSON reader ignores content after the first value, so require the payload to end with the
# object's closing brace. That is trivial with only one; the pattern skips braces inside strings.
_SINGLE_JSON_OBJECT_PATTERN = (
    r'(?s)\A[ \t\r\n]*+\{(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+\}[ \t\r\n]*+\z'
)
_PARSED_PAYLOAD_SQL = f"""
    CASE WHEN instr(payload, '}}') = length(payload) OR payload RLIKE r'{_SINGLE_JSON_OBJECT_PATTERN}'
    THEN from_json(
        payload, 'map<string,string>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')
    ) END"""


def ensure_parallelism(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` if its file ``scan`` has too few partitions to use the available cores.

    Payloads compress well and are expensive to parse, so even a small file can be CPU-intensive.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(parallelism) if num_partitions * 2 < parallelism else df


def explode_staged_fields(
    staged_df: DataFrame,
    run_time: DatetimeLike,
    field_filter: Callable[[Field], object] = lambda field: True,
) -> DataFrame:
    """Explode each parseable row into one row per field matching ``field_filter``, keeping duplicates.

    The output includes ``column_name``, ``is_key`` and ``parent_table`` from the schema, ``given``
    (whether the payload contains the column), ``raw`` (the payload value), ``text`` (the value with
    defaults applied and empty strings as null) and ``problem`` (the type validation error, if any).
    """
    tables = [
        table for table in DECLARED_TABLES if any(map(field_filter, table.fields))
    ]
    field_types = list(
        dict.fromkeys(
            f.type for table in tables for f in filter(field_filter, table.fields)
        )
    )

    def field_metadata_sql(field: Field) -> str:
        return (
            f"struct('{field.name}' AS column_name, {field_types.index(field.type)} AS type_no, "
            f"{field.key} AS is_key, nullif('{field.parent or ''}', '') AS parent_table, "
            f"{field.default_literal(to_datetime(run_time))} AS default_text)"
        )

    metadata_exprs = {
        t: f"array({', '.join(map(field_metadata_sql, filter(field_filter, t.fields)))})"
        for t in tables
    }
    error_branches = " ".join(
        f"WHEN {n} THEN {dtype.problem('text')}" for n, dtype in enumerate(field_types)
    )
    filtered_df = staged_df.filter(
        F.col("table_name").isin([table.name for table in tables])
    )
    fields_df = (
        _parse_payload(filtered_df, tables)
        .filter("parsed IS NOT NULL")
        .selectExpr(
            "row_id",
            "table_name",
            "parsed",
            f"inline({_case_by_table_sql(metadata_exprs)})",
        )
    )
    return _with_columns_evaluated_once(
        fields_df, {"text": _raw_value_sql("column_name", "default_text")}
    ).selectExpr(
        "* EXCEPT (parsed, type_no, default_text)",
        "map_contains_key(parsed, column_name) AS given",
        "parsed[column_name] AS raw",
        f"CASE WHEN text IS NOT NULL THEN CASE type_no {error_branches} END END AS problem",
    )


def classify_staged_rows(
    staged_df: DataFrame,
    run_time: DatetimeLike,
    tables: Sequence[Table] = DECLARED_TABLES,
) -> DataFrame:
    """Apply row-level validation and add the columns needed for cross-row checks.

    ``outcome`` is the first of UNREADABLE, MISFIT, NULL_VALUE and CHECK_FAILED that applies, else
    SOUND. ``texts`` holds each column's string value, or null if invalid for its type. ``row_key``
    and ``parents`` hold the primary and foreign keys, as described by ``Table.keys_as_text``.
    """
    positions = range(max(len(table.fields) for table in tables))
    df, valid_text_exprs = _with_raw_values(staged_df, run_time, tables, positions)
    cast_exprs = {table: _build_cast_exprs(table, valid_text_exprs) for table in tables}
    key_exprs = {table: table.keys_as_text(cast_exprs[table]) for table in tables}
    null_checks = {
        table: " OR ".join(
            f"text_{n} IS NULL" for n, f in enumerate(table.fields) if f.required
        )
        for table in tables
    }
    outcome_sql = f"""
        CASE WHEN parsed IS NULL OR table_no IS NULL THEN 'UNREADABLE'
             WHEN {" OR ".join(f"misfit_{n}" for n in positions)} THEN 'MISFIT'
             WHEN {_case_by_table_sql(null_checks)} THEN 'NULL_VALUE'
             WHEN {_case_by_table_sql({t: t.breaks_check(cast_exprs[t]) for t in tables})} THEN 'CHECK_FAILED'
             ELSE '{SOUND}' END"""
    validation_exprs = {
        "outcome": outcome_sql,
        "misfit_columns": " + ".join(f"int(misfit_{n})" for n in positions),
        "texts": f"array({', '.join(valid_text_exprs)})",
        "row_key": _case_by_table_sql(
            {table: key_exprs[table].own for table in tables}
        ),
        "parents": _case_by_table_sql(
            {table: key_exprs[table].parents for table in tables}
        ),
    }
    return _with_columns_evaluated_once(df, validation_exprs).selectExpr(
        *staged_df.columns, "parsed", *validation_exprs
    )


def extract_staged_keys(staged_df: DataFrame, run_time: DatetimeLike) -> DataFrame:
    """Return the ``row_key`` of each parseable row with a valid key, ignoring errors in other columns."""
    positions = range(
        max(t.columns.index(name) for t in DECLARED_TABLES for name in t.key) + 1
    )
    df, valid_text_exprs = _with_raw_values(
        staged_df, run_time, DECLARED_TABLES, positions
    )
    key_exprs = {
        t: t.keys_as_text(_build_cast_exprs(t, valid_text_exprs)).own
        for t in DECLARED_TABLES
    }
    keys_df = df.selectExpr(
        "row_id", "table_name", f"{_case_by_table_sql(key_exprs)} AS row_key"
    )
    return keys_df.filter("row_key IS NOT NULL")


def typed_column_exprs(table: Table) -> list[str]:
    """Return SQL that casts a classified row to the table's schema. Invalid values become null."""
    cast_exprs = _build_cast_exprs(
        table, [f"texts[{n}]" for n in range(len(table.fields))]
    )
    return [f"{expr} AS {name}" for name, expr in cast_exprs.items()]


def read_staged(
    staged_df: DataFrame, table: Table, run_time: DatetimeLike
) -> DataFrame:
    """Return one table's typed staged rows with their validation outcomes, keeping duplicates."""
    classified_df = classify_staged_rows(
        staged_df.filter(f"table_name = '{table.name}'"), run_time, [table]
    )
    defaulted_flags = [
        f"int(NOT map_contains_key(parsed, '{f.name}'))"
        for f in table.fields
        if f.default
    ]
    return classified_df.selectExpr(
        "row_id",
        *typed_column_exprs(table),
        f"{' + '.join(defaulted_flags) or 0} AS defaulted_columns",
        "misfit_columns",
        "table_name",
        "payload",
        "outcome",
    )


def get_valid_rows(
    staged_df: DataFrame, table: Table, run_time: DatetimeLike
) -> DataFrame:
    """Return one table's typed rows that pass row-level validation, keeping duplicates."""
    valid_df = read_staged(staged_df, table, run_time).filter(f"outcome = '{SOUND}'")
    return valid_df.selectExpr("row_id", *table.columns)


def get_first_valid_rows(
    staged_df: DataFrame, table: Table, run_time: DatetimeLike
) -> DataFrame:
    """Deduplicate a table's valid staged rows by primary key, keeping the first to arrive."""
    first_row = F.min_by(F.struct(*table.attributes), "row_id").alias("first")
    deduplicated_df = (
        get_valid_rows(staged_df, table, run_time).groupBy(*table.key).agg(first_row)
    )
    return deduplicated_df.select(*table.key, "first.*")


def read_loaded_or_staged(
    station: Station, table: Table, run_time: DatetimeLike
) -> DataFrame:
    """Return the loaded table, or build it from staged rows if it has not been loaded yet."""
    if table.name in station:
        return station[table.name]
    return get_first_valid_rows(station["staged_rows"], table, run_time)


def _with_raw_values(
    staged_df: DataFrame,
    run_time: DatetimeLike,
    tables: Sequence[Table],
    positions: range,
) -> tuple[DataFrame, list[str]]:
    """Add ``text_<n>`` and ``misfit_<n>`` per column position; also return SQL that nulls invalid values.

    Indexing by position lets tables with the same type at a position share one expression.
    """
    run_datetime = to_datetime(run_time)

    def text_sql(position: int) -> str:
        fields = [
            t.fields[position] if position < len(t.fields) else None
            for t in DECLARED_TABLES
        ]
        names = ", ".join(f"'{field.name}'" if field else "NULL" for field in fields)
        defaults = ", ".join(
            field.default_literal(run_datetime) if field else "NULL" for field in fields
        )
        return _raw_value_sql(
            f"get(array({names}), table_no)", f"get(array({defaults}), table_no)"
        )

    def has_type_error_sql(position: int) -> str:
        text_column = f"text_{position}"
        error_exprs = {
            t: t.fields[position].type.problem(text_column)
            for t in tables
            if position < len(t.fields)
        }
        return f"{text_column} IS NOT NULL AND {_case_by_table_sql(error_exprs)} IS NOT NULL"

    df = _with_columns_evaluated_once(
        _parse_payload(staged_df, tables), {f"text_{n}": text_sql(n) for n in positions}
    )
    df = _with_columns_evaluated_once(
        df, {f"misfit_{n}": has_type_error_sql(n) for n in positions}
    )
    return df, [f"if(misfit_{n}, NULL, text_{n})" for n in positions]


def _parse_payload(staged_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add the payload as a map (null if malformed) and the table index (null if unknown)."""
    map_entries = ", ".join(
        f"'{table.name}', {DECLARED_TABLES.index(table)}" for table in tables
    )
    table_index_sql = f"map({map_entries})[table_name]"
    return _with_columns_evaluated_once(
        staged_df, {"parsed": _PARSED_PAYLOAD_SQL, "table_no": table_index_sql}
    )


def _raw_value_sql(column_name: str, default: str) -> str:
    value = f"parsed[{column_name}]"
    return (
        f"CASE WHEN {value} != '' THEN {value} "
        f"WHEN NOT map_contains_key(parsed, {column_name}) THEN {default} END"
    )


def _build_cast_exprs(table: Table, text_exprs: Sequence[str]) -> dict[str, str]:
    return {
        field.name: field.type.convert(expr)
        for field, expr in zip(table.fields, text_exprs)
    }


def _case_by_table_sql(exprs_by_table: Mapping[Table, str]) -> str:
    """Build a SQL CASE that selects the expression for the row's table, or null if there is none."""
    indices_by_expr = defaultdict(list)
    for table, sql in exprs_by_table.items():
        indices_by_expr[sql].append(str(DECLARED_TABLES.index(table)))
    branches = (
        f"WHEN table_no IN ({', '.join(indices)}) THEN {sql}"
        for sql, indices in indices_by_expr.items()
    )
    return f"CASE {' '.join(branches)} END"


def _with_columns_evaluated_once(
    df: DataFrame, column_exprs: Mapping[str, str]
) -> DataFrame:
    """Add columns with large SQL expressions, evaluating each only once per row.

    The generator stops Spark from inlining them into every filter that uses them. The lambda excludes
    them from whole-stage codegen, whose single method would grow too large for the JVM to compile.
    """
    struct_fields = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
    packed_df = df.selectExpr(
        "*", f"struct({struct_fields}, exists(array(1), x -> x > 0) AS _) AS packed"
    )
    return packed_df.selectExpr("*", "inline(array(packed))").drop("packed", "_")
