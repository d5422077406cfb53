"""Test the physical plan properties that determine whether a job scales."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from coachyard.catalog import jobs, load_sql
from coachyard.operators import joins, sales
from coachyard.operators.effects import flag_refunded
from coachyard.operators.joins import allow_skew_split
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    sample_folder,
    staged,
    collect_sorted,
)


def get_query_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def executed_plans(spark, capsys, monkeypatch):
    """Provide a job runner that returns the final plans of the job's writes and result."""
    original_init = DataFrameWriter.__init__

    def execute_and_explain(df: DataFrame) -> None:
        df.collect()
        df.explain()

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        execute_and_explain(df)
        original_init(writer, df)

    def run_job(name: str, source: str) -> str:
        execute_and_explain(jobs()[name](spark, source))
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
    return run_job


def test_scans_use_predicate_pushdown_and_column_pruning(spark, capsys):
    plan = get_query_plan(
        jobs()["low_load_report"](spark, sample_folder("sf0.001")), capsys, "formatted"
    )
    assert "GreaterThanOrEqual(trip_date_time" in plan
    assert "IsNull(refund_id)" in plan
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search(
        "passenger_name|passenger_ic|seat_no|price|company_address", read_schemas
    )


@pytest.mark.parametrize(
    "name", ["check_not_null", "check_value_ranges", "check_driver_shifts"]
)
def test_multi_split_feed_is_parsed_once_without_repartitioning(
    spark, capsys, configure, name
):
    configure("spark.sql.files.openCostInBytes", "1")
    plan = get_query_plan(jobs()[name](spark, sample_folder("sf0.001")), capsys)
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("from_json")


def test_top_n_routes_are_limited_before_shuffle(spark, capsys):
    plan = get_query_plan(
        jobs()["weakest_routes_per_company"](spark, sample_folder("sf0.001")), capsys
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_skewed_join_to_aggregate_is_split(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 1, id) AS key"
    )
    joined_df = df.join(
        allow_skew_split(df.groupBy("key").agg(F.count("*")), "key"), "key"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(
    "name",
    [
        "low_load_report",
        "yield_report",
        "weakest_routes_per_company",
        "company_monthly_revenue",
        "company_monthly_revenue_all_lines",
        "company_revenue_totals",
        "revenue_summary",
        "company_revenue_statements",
    ],
)
def test_tickets_are_filtered_by_period_before_joining_booking_lines(
    executed_plans, name
):
    nodes = executed_plans(name, sample_folder("sf0.001")).splitlines()
    depths = [re.match(r"\W*", node).end() for node in nodes]
    join_index = next(
        n for n, node in enumerate(nodes) if re.search(r"Join \[ticket_id", node)
    )
    subtree_end = next(
        n for n in range(join_index + 1, len(nodes)) if depths[n] <= depths[join_index]
    )
    assert "trip_date_time" in "".join(nodes[join_index:subtree_end])


def skewed_key(n: int) -> int:
    return 1 if n % 4 else n


def day(offset: int) -> datetime:
    return datetime(2025, 6, 1) + timedelta(days=offset)


ROW_IDS = range(20_000)
SINGLE_TICKET_REQUEST = {"request_kind": "TICKETS", "quantity": 1, "price": 1}
HOT_KEY_CASES = {
    "check_foreign_keys": (
        "id",
        lambda: {
            "staged_rows": [
                staged(n, "drivers", company_id=skewed_key(n)) for n in ROW_IDS
            ]
        },
    ),
    "validate_ticket_requests": (
        "trip_id",
        lambda: {
            "trips": [{"trip_id": n, "trip_status": "Planning"} for n in range(100)],
            "trip_requests": [
                dict(SINGLE_TICKET_REQUEST, request_id=n, trip_id=skewed_key(n))
                for n in ROW_IDS
            ],
        },
    ),
    "reassign_buses": (
        "company_id",
        lambda: {"trips": [{"trip_id": n, "trip_date_time": day(n)} for n in ROW_IDS]},
    ),
    "forecast_route_demand": (
        "start_terminal",
        lambda: {
            "trips": [
                {"trip_id": n, "trip_status": "End", "trip_date_time": day(n)}
                for n in ROW_IDS
            ]
        },
    ),
}


@pytest.mark.parametrize("name", HOT_KEY_CASES)
def test_skew_join_optimization_applies_without_forcing(
    executed_plans, make_station, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    configure("spark.sql.files.openCostInBytes", "1")
    join_key, make_tables = HOT_KEY_CASES[name]
    source = make_station(companies=[{}], buses=[{"bus_capacity": 40}], **make_tables())
    assert re.search(rf"Join\(skew=true\) \[{join_key}#", executed_plans(name, source))


def collect_shuffle_stats(df: DataFrame) -> list[tuple[int, int]]:
    """Execute the DataFrame and return (records written, partition count) for each shuffle."""

    def find_shuffles(node) -> list[tuple[int, int]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return find_shuffles(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return find_shuffles(node.plan())
        children = node.children()
        stats = [
            shuffle
            for n in range(children.size())
            for shuffle in find_shuffles(children.apply(n))
        ]
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((records_written, node.numPartitions()))
        return stats

    df.collect()
    return find_shuffles(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def shuffles(monkeypatch) -> list[tuple[int, int]]:
    """Record ``collect_shuffle_stats`` results for every DataFrame written during a test."""
    original_init = DataFrameWriter.__init__
    stats = []

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        stats.extend(collect_shuffle_stats(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
    return stats


def test_large_cancellation_shuffles_only_sales_of_cancelled_trips(
    spark, make_station, configure, monkeypatch, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MIN_SIFTED_KEYS", 10)
    ticket_ids = range(5000)
    source = make_station(
        buses=[{}],
        trips=[{"trip_id": n} for n in range(50)],
        trip_requests=[{"request_kind": "CANCEL", "trip_id": 7}],
        tickets=[{"ticket_id": n, "trip_id": n % 50} for n in ticket_ids],
        booking_details=[{"booking_id": n, "ticket_id": n} for n in ticket_ids],
        bookings=[{"booking_id": n, "payment_id": n} for n in ticket_ids],
        payments=[{"payment_id": n} for n in ticket_ids],
    )
    lines_df = jobs()["mark_refunded"](spark, source)
    assert collect_sorted(lines_df, "ticket_id", "newly_refunded") == [
        (n, n % 50 == 7) for n in ticket_ids
    ]
    # With broadcast joins disabled, only tickets are fully shuffled, to join the cancelled trip.
    assert [row_count for row_count, _ in shuffles if row_count > 500] == [
        len(ticket_ids)
    ]


def test_flag_refunded_ignores_unrelated_refund_ids_and_shuffles_few_rows(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    columns = "booking_id ticket_id refund_id"
    refunded = [(1, n, 100 + n) for n in range(40_000)]
    unrelated = [(2, 0, None), (2, 1, 99), (2, 2, 105)]
    flagged_df = flag_refunded(
        make_df(spark, columns, refunded + unrelated), make_df(spark, columns, refunded)
    )
    assert collect_sorted(flagged_df) == [
        (*line, line[0] == 1) for line in refunded + unrelated
    ]
    assert max(row_count for row_count, _ in collect_shuffle_stats(flagged_df)) < 100


@pytest.mark.parametrize(
    "name",
    [
        "mark_refunded",
        "validate_cancellations",
        "close_departed_trips",
        "stranded_passengers",
    ],
)
def test_prefiltering_sales_does_not_change_results(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(joins, "MIN_SIFTED_KEYS", 1)
    assert_same_rows(jobs()[name](spark, awkward), run_sql(awkward, load_sql(name)))


def test_seat_aggregation_bounds_rows_per_task(
    spark, make_station, monkeypatch, shuffles
):
    monkeypatch.setattr(sales, "TICKETS_PER_TASK", 100)
    ticket_ids = range(100 * (spark.sparkContext.defaultParallelism + 12))
    source = make_station(
        tickets=[{"ticket_id": n, "seat_no": f"S{max(n, 1)}"} for n in ticket_ids],
        booking_details=[
            {"booking_id": n, "ticket_id": t} for n, t in enumerate([*ticket_ids, 5, 5])
        ],
    )
    assert collect_sorted(jobs()["double_sold_seats"](spark, source)) == [
        (1, "S1", 2, 2, 2, 0),
        (1, "S5", 3, 1, 3, 5),
    ]
    assert (
        max(row_count // partition_count for row_count, partition_count in shuffles)
        == 100
    )
