"""Fixed-width text reports, formatted on the executors as one row per output line."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.operators.numbering import assign_ids
from coachyard.sources.releases import JobOutput

# The page width and footer line of the station's printed reports.
REPORT_WIDTH = 120
FOOTER_LINE = ("=" * 54 + "End Of Report").ljust(REPORT_WIDTH, "=")


class ReportColumn(NamedTuple):
    """A fixed-width report column. The first column is left-aligned and the rest are right-aligned."""

    heading: str
    width: int
    text: Column


def month_label() -> Column:
    return F.expr("concat(year, '-', month_name)")


def format_detail_lines(
    cells: Sequence[ReportColumn], calendar_order: bool, where: str = "true"
) -> Column:
    """Aggregate a section's monthly rows into an array of formatted lines, one per month.

    Within a year, months are sorted alphabetically (April first) unless ``calendar_order`` is set.
    """
    line = _align_columns(cells, [cell.text for cell in cells]).alias("line")
    month_sort_key = "month" if calendar_order else "month_name"
    entry = F.when(F.expr(where), F.struct("year", month_sort_key, line))
    return F.sort_array(F.collect_list(entry)).getField("line")


def render_statements(
    sections: DataFrame,
    order_by: Sequence[str],
    cells: Sequence[ReportColumn],
    subject: str,
    name: Column,
    closing: Column,
    totals: Sequence[Column],
) -> DataFrame:
    """Render one statement per section, plus a footer, as ``(section_no, line_no, line_text)`` rows.

    ``sections`` must have a ``details`` column built by ``format_detail_lines``. ``closing`` is a
    section's total line, and ``totals`` are the footer lines, as aggregates over all sections.
    """
    blank = F.lit("")
    colon_rule, double_rule, single_rule = (
        F.lit(character * REPORT_WIDTH) for character in ":=-"
    )
    title = F.concat(F.lit(f"{subject}: "), name)
    headings = _align_columns(cells, [F.lit(cell.heading) for cell in cells])
    not_found_line = F.concat(F.lit(f"{subject} "), name, F.lit(" is not found."))
    lines = F.concat(
        F.array(colon_rule, blank, title, blank, double_rule, headings, double_rule),
        F.when(F.size("details") > 0, F.col("details")).otherwise(
            F.array(not_found_line)
        ),
        F.array(double_rule, blank, closing, blank, single_rule, single_rule),
    )
    sections = assign_ids(sections, "section_no", order_by, 1)
    body = sections.select("section_no", lines.alias("lines"))
    footer = sections.agg(
        F.count("*") + 1, F.array(blank, *totals, blank, F.lit(FOOTER_LINE))
    )
    return (
        body.union(footer)
        .selectExpr("section_no", "posexplode(lines) AS (position, line_text)")
        .selectExpr("section_no", "position + 1 AS line_no", "line_text")
    )


def publish_report(output: JobOutput, lines: DataFrame) -> None:
    """Write ``report`` as text files, sorted by section and line when read in filename order."""
    text = lines.orderBy("section_no", "line_no").select("line_text")
    output.publish(lambda release: release.replace("report", text, "text"))


def _align_columns(cells: Sequence[ReportColumn], values: Sequence[Column]) -> Column:
    first = F.rpad(values[0], cells[0].width, " ")
    rest = (
        F.lpad(value, cell.width, " ") for cell, value in zip(cells[1:], values[1:])
    )
    return F.concat_ws(" ", first, *rest)
