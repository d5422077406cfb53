"""Change data capture (CDC): read a change feed, apply changes, and diff two snapshots.

A change record has the row's key, a ``trans_action``, and the non-key columns as ``old_row`` and
``new_row`` structs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.schema.model import Table


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    """Filter a feed to inserts, updates and deletes, without deduplicating redelivered records."""
    return feed.filter("trans_action IN ('INSERT', 'UPDATE', 'DELETE')")


def deciding_changes(feed: DataFrame) -> DataFrame:
    """Return each trip's latest valid change by ``change_seq``. Deletes have a null ``new_row``."""
    valid_changes = filter_valid_changes(feed).filter(
        "trans_action = 'DELETE' OR new_row IS NOT NULL"
    )
    return valid_changes.groupBy("trip_id").agg(
        F.expr("max(change_seq) AS change_seq"),
        F.expr(
            "max_by(if(trans_action = 'DELETE', NULL, new_row), change_seq) AS new_row"
        ),
    )


def merged_trips(trips: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge the latest changes into trips, setting ``last_change_seq`` on the upserted rows."""
    unchanged = trips.join(latest_changes, "trip_id", "left_anti")
    upserts = latest_changes.filter("new_row IS NOT NULL").selectExpr(
        "trip_id", "new_row.*", "change_seq AS last_change_seq"
    )
    return upserts.unionByName(unchanged, allowMissingColumns=True)


def to_row_images(rows: DataFrame, table: Table, image_column: str) -> DataFrame:
    """Select each row's key and pack its non-key columns into the ``image_column`` struct."""
    return rows.selectExpr(
        *table.key, f"struct({', '.join(table.attributes)}) AS {image_column}"
    )


def to_change_records(rows: DataFrame, table: Table, action: str) -> DataFrame:
    """Convert rows to ``INSERT`` or ``DELETE`` change records."""
    image_column, null_column = (
        ("new_row", "old_row") if action == "INSERT" else ("old_row", "new_row")
    )
    return to_row_images(rows, table, image_column).selectExpr(
        "*",
        f"'{action}' AS trans_action",
        f"if(false, {image_column}, NULL) AS {null_column}",
    )


def diff_snapshots(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Return the change records between two table snapshots, including ``changed_columns``."""
    changed_columns_sql = ", ".join(
        f"if(old_row.{name} <=> new_row.{name}, NULL, '{name}')"
        for name in table.attributes
    )
    joined = to_row_images(before, table, "old_row").join(
        to_row_images(after, table, "new_row"), table.key, "full"
    )
    return joined.filter("NOT old_row <=> new_row").selectExpr(
        *table.key,
        """CASE WHEN old_row IS NULL THEN 'INSERT' WHEN new_row IS NULL THEN 'DELETE'
           ELSE 'UPDATE' END AS trans_action""",
        "old_row",
        "new_row",
        f"""if(old_row IS NULL OR new_row IS NULL, NULL, concat_ws(',', {changed_columns_sql}))
            AS changed_columns""",
    )
