"""Batch request validation that gives the same results as sequential processing.

Each request depends on the earlier ones for its trip, but the feed can be heavily skewed towards
one trip, so requests are never replayed in a loop. Validation relies on these invariants instead:

* seats only increase, and only until the trip's first status change, as it never returns to planning;
* the passenger count decreases once, at the first accepted cancellation;
* the ended status is terminal.

Successive passes of running aggregates locate these transitions. That gives the trip state before
each request, so every request can then be validated independently.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.money import TOTAL_TYPE, total
from coachyard.functions.statuses import ENDED, MINIMUM_PASSENGERS, trip_has_status
from coachyard.operators.joins import allow_skew_split
from coachyard.operators.ordering import (
    GroupOrder,
    nearest_non_null,
    running_max,
    running_min,
    running_sum,
)
from coachyard.operators.rules import ALL_KINDS, CANCEL, STATUS, TICKETS, RuleSet
from coachyard.operators.sales import (
    materialize_for_trips,
    count_passengers_by_trip,
    get_passenger_lines,
    get_refundable_lines,
)
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

REQUEST_COLUMNS = [
    "request_id",
    "request_kind",
    "trip_id",
    "price",
    "quantity",
    "new_status",
    "user_id",
]

# Verdict output columns for each request kind.
VERDICT_COLUMNS = ["request_id", "trip_id", "accepted", "reason", "code"]
TICKET_VERDICT_COLUMNS = [
    *VERDICT_COLUMNS,
    "if(accepted, seats_before, NULL) AS seats_before",
    "if(accepted, seats_after, NULL) AS seats_after",
]
STATUS_VERDICT_COLUMNS = [
    *VERDICT_COLUMNS,
    "status_before AS old_status",
    "new_status",
    "accrued",
]


class ValidationResult(NamedTuple):
    """Request verdicts, the lines that may need a refund, and the tickets of trips that may end."""

    verdicts: DataFrame
    refundable: DataFrame | None
    ending_tickets: DataFrame | None


def validate_feed(
    station: Station,
    feed: DataFrame,
    kinds: Collection[str],
    min_passengers: int = MINIMUM_PASSENGERS,
) -> ValidationResult:
    """Validate requests of the given kinds, reading sales only for the trips they reference.

    With ``ALL_KINDS`` the feed is not filtered, so requests of an unknown kind also get a verdict.
    """
    is_whole_feed = set(kinds) == set(ALL_KINDS)
    if not is_whole_feed:
        feed = feed.filter(F.col("request_kind").isin(*kinds))
    trip_flags = feed.groupBy("trip_id").agg(
        F.expr(f"any(request_kind = '{CANCEL}') AS may_cancel"),
        F.expr(
            f"any(request_kind = '{STATUS}' AND upper(new_status) = '{ENDED}') AS may_end"
        ),
    )

    passengers = refundable_lines = ending_tickets = None
    if STATUS in kinds or CANCEL in kinds:
        # Semi-joins preserve a small feed's size estimate, which avoids shuffling the tickets.
        is_ended = trip_has_status(ENDED).eqNullSafe(True)
        trips = trip_flags.join(
            station["trips"].filter(~is_ended), "trip_id", "left_semi"
        )
        if is_whole_feed:
            # Passenger counts of ended trips don't affect any verdict, but are part of the output.
            ended_trips = trip_flags.join(
                station["trips"].filter(is_ended), "trip_id", "left_semi"
            )
            trips = trips.union(ended_trips.selectExpr("trip_id", "false", "false"))
        filtered_station = materialize_for_trips(station, trips)
        lines = get_passenger_lines(filtered_station).drop("may_end")
        if CANCEL in kinds:
            lines = materialize(lines)
            refund_candidates = lines.filter("may_cancel").drop("may_cancel")
            refundable_lines = materialize(
                get_refundable_lines(station, refund_candidates)
            )
        if STATUS in kinds:
            passengers = count_passengers_by_trip(lines)
            ending_tickets = filtered_station["tickets"].filter("may_end")
    requested_trips = station["trips"].join(trip_flags, "trip_id", "left_semi")
    initial_states = get_initial_trip_states(
        station.with_tables(trips=requested_trips), passengers, refundable_lines
    )
    return ValidationResult(
        validate_requests(feed, initial_states, RuleSet(kinds, min_passengers)),
        refundable_lines,
        ending_tickets,
    )


def get_initial_trip_states(
    station: Station,
    passengers: DataFrame | None = None,
    refundable_lines: DataFrame | None = None,
) -> DataFrame:
    """Return each trip's state before any request is applied, as input to the validation rules.

    Status requests need ``passengers``, a ``passenger_count`` per trip, and cancellations need
    ``refundable_lines``. Counts and totals default to 0 when their input is omitted.
    """
    trips = station["trips"].join(station["buses"], "bus_id", "left")
    if passengers is None:
        trips = trips.selectExpr("*", "bigint(0) AS passenger_count")
    else:
        trips = trips.join(passengers, "trip_id", "left")
    if refundable_lines is None:
        trips = trips.selectExpr("*", "bigint(0) AS owed_count", "0 AS owed_total")
    else:
        refund_totals = refundable_lines.groupBy("trip_id").agg(
            F.count("*").alias("owed_count"), total("refund_amount").alias("owed_total")
        )
        trips = trips.join(refund_totals, "trip_id", "left")
    return trips.selectExpr(
        "trip_id",
        "true AS found",
        "bus_capacity",
        "trip_status AS first_status",
        "available_seats AS first_seats",
        "zeroifnull(passenger_count) AS first_passengers",
        "zeroifnull(owed_count) AS owed_count",
        f"cast(zeroifnull(owed_total) AS {TOTAL_TYPE}) AS owed_total",
    )


def validate_requests(
    requests: DataFrame, initial_states: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return one verdict per distinct request, applying requests per trip in ``request_id`` order.

    ``initial_states`` comes from ``get_initial_trip_states``. Passes that are not needed for
    ``rules.kinds`` are skipped.
    """
    if list(rules.kinds) == [CANCEL]:
        return _validate_cancellations(requests, initial_states, rules)
    order = GroupOrder(requests, ["trip_id"], ["request_id"])
    if order.cuts_groups:
        initial_states = materialize(initial_states)
    df = requests.selectExpr(*REQUEST_COLUMNS).distinct()
    if TICKETS in rules.kinds:
        df = df.join(
            _allocate_ticket_quantities(requests, initial_states), "request_id", "left"
        )
    df = _join_initial_state(df, initial_states)
    if order.cuts_groups:
        df = materialize(df)

    if TICKETS in rules.kinds:
        df = order.earlier(df, issued=running_sum(F.col("granted")))
        df = df.withColumn("seats", F.expr("first_seats + issued"))
    transition_rules = rules._replace(
        kinds=[kind for kind in rules.kinds if kind != TICKETS]
    )
    if transition_rules.kinds:
        df = _with_prior_trip_state(
            order.earlier(df, moved=running_max(transition_rules.accepts())),
            order,
            rules,
        )
    if CANCEL in rules.kinds and STATUS in rules.kinds:
        # The state so far is only correct up to the first accepted cancellation. That reduces the
        # passenger count, which may change the verdicts of later status requests.
        df = order.earlier(df, refunded=running_max(RuleSet([CANCEL]).accepts()))
        df = df.withColumn(
            "passengers", F.expr("passengers - if(refunded, owed_count, 0)")
        )
        df = _with_prior_trip_state(df, order, rules)
    return _evaluate_rules(df, rules)


def validate_single_requests(
    requests: DataFrame, initial_states: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return the same verdicts as ``validate_requests`` for a batch with at most one request per trip."""
    return _evaluate_rules(_join_initial_state(requests, initial_states), rules)


def get_first_cancellations(feed: DataFrame) -> DataFrame:
    """Return each trip's first cancellation. In a cancellation-only batch, no later one can succeed."""
    cancellations = feed.filter(f"request_kind = '{CANCEL}' AND trip_id IS NOT NULL")
    return cancellations.groupBy("trip_id").agg(F.min("request_id").alias("request_id"))


def get_lines_to_refund(station: Station, cancellations: DataFrame) -> DataFrame:
    """Return the lines to refund, with the columns of ``cancellations`` (at most one row per trip)."""
    requests = _join_initial_state(cancellations, get_initial_trip_states(station))
    accepted = requests.withColumn("request_kind", F.lit(CANCEL)).filter(
        RuleSet([CANCEL]).accepts()
    )
    cancelled = materialize(accepted.select(*cancellations.columns))
    return get_refundable_lines(
        station,
        materialize(get_passenger_lines(materialize_for_trips(station, cancelled))),
    )


def _validate_cancellations(
    requests: DataFrame, initial_states: DataFrame, rules: RuleSet
) -> DataFrame:
    """Validate a cancellation-only batch without sorting: requests after a trip's first see the same state."""
    first_cancellations = get_first_cancellations(requests).withColumnRenamed(
        "request_id", "first_request"
    )
    initial_states = allow_skew_split(
        initial_states.join(first_cancellations, "trip_id"), "trip_id"
    )
    df = _join_initial_state(
        requests.selectExpr(*REQUEST_COLUMNS).distinct(), initial_states
    )
    is_already_cancelled = (
        F.col("request_id") > F.col("first_request")
    ) & rules.accepts()
    status = F.when(is_already_cancelled, "CANCELLED").otherwise(F.col("status"))
    return _evaluate_rules(df.withColumn("status", status), rules)


def _join_initial_state(requests: DataFrame, initial_states: DataFrame) -> DataFrame:
    return requests.join(initial_states, "trip_id", "left").selectExpr(
        "*",
        "first_status AS status",
        "bigint(first_seats) AS seats",
        "first_passengers AS passengers",
        "false AS refunded",
    )


def _allocate_ticket_quantities(
    requests: DataFrame, initial_states: DataFrame
) -> DataFrame:
    """Compute the quantity ``granted`` to each ticket request that fits, assuming its trip stays in planning.

    Rejected requests use no capacity, so a running sum is not enough. However, the remaining
    capacity (``room``) only decreases: of the requests for q seats, only the first room / q can
    ever fit. That leaves about room * ln(room) candidates per trip regardless of feed size, and
    those are evaluated in order.
    """
    ticket_requests = requests.filter(f"request_kind = '{TICKETS}'").selectExpr(
        *REQUEST_COLUMNS
    )
    eligible_requests = (
        allow_skew_split(
            _join_initial_state(
                ticket_requests, allow_skew_split(initial_states, "trip_id")
            ),
            "trip_id",
        )
        .filter(RuleSet([TICKETS]).accepts())
        .selectExpr("trip_id", "quantity", "request_id", "bus_capacity - seats AS room")
        .distinct()
    )
    order = GroupOrder(ticket_requests, ["trip_id", "quantity"], ["request_id"])
    candidates = (
        order.earlier(eligible_requests, taken=running_sum(F.col("quantity")))
        .filter("taken + quantity <= room")
        .groupBy("trip_id", "room")
        .agg(
            F.expr("sum(quantity) <= room AS all_fit"),
            F.expr(
                "sort_array(collect_list(struct(request_id, quantity AS granted))) AS queue"
            ),
        )
    )
    return candidates.selectExpr("""inline(if(all_fit, queue, aggregate(
            queue,
            struct(room AS free, slice(queue, 1, 0) AS served),
            (bus, next) -> if(
                next.granted <= bus.free,
                struct(bus.free - next.granted AS free, concat(bus.served, array(next)) AS served),
                bus),
            bus -> bus.served)))""")


def _with_prior_trip_state(
    df: DataFrame, order: GroupOrder, rules: RuleSet
) -> DataFrame:
    """Set ``status`` and ``seats`` to their values before each request, given ``passengers`` at that point.

    After its first status change, a trip is scheduled, cancelled or ended. Until it ends, a request
    produces the same state whether the trip is scheduled or cancelled, so both are treated as scheduled.
    """
    df = df.withColumn("works", rules.accepts("if(moved, 'SCHEDULED', first_status)"))
    sets_status = f"works AND request_kind = '{STATUS}'"
    status_update = "struct(request_id, new_status)"
    df = order.earlier(
        df,
        issued=running_sum(
            F.expr(f"if(works AND request_kind = '{TICKETS}', quantity, 0)")
        ),
        last_set=nearest_non_null(F.expr(f"if({sets_status}, new_status, NULL)")),
        last_kind=nearest_non_null(
            F.expr(f"if(works AND request_kind != '{TICKETS}', request_kind, NULL)")
        ),
        ending=running_min(
            F.expr(
                f"if({sets_status} AND upper(new_status) = 'END', {status_update}, NULL)"
            )
        ),
    )
    # Cancelling an already cancelled trip is rejected, so the status keeps its original casing.
    status_expr = f"""
        CASE WHEN ending IS NOT NULL THEN ending.new_status
             WHEN upper(coalesce(last_set, first_status)) = 'CANCELLED'
                  OR last_kind IS DISTINCT FROM '{CANCEL}' THEN coalesce(last_set, first_status)
             ELSE 'CANCELLED' END"""
    return df.withColumns(
        {"status": F.expr(status_expr), "seats": F.expr("first_seats + issued")}
    )


def _evaluate_rules(df: DataFrame, rules: RuleSet) -> DataFrame:
    evaluated = (
        df.withColumn("reason", rules.reason())
        .withColumn("code", rules.code())
        .selectExpr("*", "if(reason IS NULL, request_kind, '') AS applied")
        .selectExpr("*", f"applied = '{CANCEL}' AND refunded IS NOT TRUE AS refunding")
    )
    return evaluated.selectExpr(
        *REQUEST_COLUMNS,
        "reason IS NULL AS accepted",
        "reason",
        "code",
        "status AS status_before",
        f"""CASE applied WHEN '{CANCEL}' THEN 'CANCELLED' WHEN '{STATUS}' THEN new_status
            ELSE status END AS status_after""",
        "int(seats) AS seats_before",
        f"int(seats + if(applied = '{TICKETS}', quantity, 0)) AS seats_after",
        "passengers - if(refunding, owed_count, 0) AS passengers_after",
        "if(refunding, owed_count, 0) AS refund_count",
        "if(refunding, owed_total, 0) AS refund_total",
        f"""(applied = '{STATUS}' AND upper(status) = 'SCHEDULED' AND upper(new_status) = 'END')
            IS TRUE AS accrued""",
    )
