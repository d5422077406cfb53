"""Append-only audit log for the trips table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.times import DatetimeLike, moment, format_time_of_day
from coachyard.operators.numbering import assign_ids
from coachyard.schema.tables import TRIPS, TRIPS_AUDIT
from coachyard.sources.releases import Release

# Table that tracks the ``change_seq`` values already audited by a batch or streaming job.
AUDITED_CHANGES = "audited_changes"


def build_audit_rows(changes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build one audit row per change, passing through the ``carry`` columns.

    Each change must already have a ``trips_audit_id``. The base columns hold the after image for
    inserts and the before image otherwise. The ``new_`` columns are populated only for updates,
    whether or not the value changed.
    """
    image_exprs = {}
    for name in TRIPS.attributes:
        image_exprs[name] = (
            f"if(trans_action = 'INSERT', new_row.{name}, old_row.{name})"
        )
        image_exprs[f"new_{name}"] = (
            f"if(trans_action = 'UPDATE', new_row.{name}, NULL)"
        )
    timestamped = changes.withColumns(
        {
            "trans_date": F.col("changed_at"),
            "trans_time": format_time_of_day("changed_at"),
        }
    )
    columns = (
        f"{image_exprs.get(name, name)} AS {name}" for name in TRIPS_AUDIT.columns
    )
    return timestamped.selectExpr(*carry, *columns)


def with_audit_metadata(
    changes: DataFrame, run_time: DatetimeLike, user: str
) -> DataFrame:
    """Add the ``user_id`` and ``changed_at`` audit columns."""
    return changes.withColumns({"user_id": F.lit(user), "changed_at": moment(run_time)})


def append_audit(
    release: Release, changes: DataFrame, order_by: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Append changes to the station's audit log, ordered by the unique column ``order_by``.

    Returns the changes with their assigned audit ids.
    """
    first_id = release.station.next_id(TRIPS_AUDIT.name)
    numbered = assign_ids(changes, "trips_audit_id", [order_by], first_id)
    release.append(
        TRIPS_AUDIT.name, build_audit_rows(numbered, carry), first_id, "trips_audit_id"
    )
    return numbered
