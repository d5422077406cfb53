"""Predicates for the free-text statuses of trips and booking lines.

Statuses are stored as entered. Unless noted, comparisons ignore case but do not trim whitespace.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachyard.functions.money import safe_divide

PLANNING = "PLANNING"
SCHEDULED = "SCHEDULED"
ENDED = "END"
CANCELLED = "CANCELLED"

# Minimum passengers for a trip to run, and minimum seats offered for it to be scheduled.
MINIMUM_PASSENGERS = 15

# Completed trips with a load factor below this threshold are classified as low-load.
LOW_LOAD_THRESHOLD = 0.4


def trip_has_status(*statuses: str) -> Column:
    return F.upper("trip_status").isin(*statuses)


def trip_is_on_timetable() -> Column:
    """Match trips included in fares and the route network. This comparison is case-sensitive."""
    return F.expr("trip_status IN ('End', 'Scheduled')")


def line_is_active() -> Column:
    """Match booking lines that are booked or transferred and have not been refunded."""
    return F.expr("refund_id IS NULL AND upper(status) IN ('BOOKED', 'TRANSFERRED')")


def line_has_id_card() -> Column:
    """Match booking lines with a recorded passenger identity card."""
    return F.expr("upper(passenger_ic) NOT IN ('UNKNOWN', '')")


def load_factor(empty_seats: str = "available_seats") -> Column:
    """Return the ratio of passengers to seats offered, regardless of bus capacity."""
    return safe_divide("passenger_count", f"{empty_seats} + passenger_count")


def is_low_load(threshold: float = LOW_LOAD_THRESHOLD) -> Column:
    """Match trips with passengers and a load factor strictly below the threshold. Never null."""
    below_threshold = (F.col("passenger_count") > 0) & (load_factor() < threshold)
    return F.coalesce(below_threshold, F.lit(False))
