"""Tests for jobs with no SQL equivalent: ML models, clustering, sketches and bus assignment."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import permutations
from random import Random

import numpy as np
import pandas as pd
import pytest

from coachyard import Station
from coachyard.catalog import load_sql
from coachyard.plans.fleet.assignment import reassign_buses
from coachyard.plans.learning.demand import (
    forecast_route_demand,
    predict_low_load,
    score_low_load,
)
from coachyard.plans.learning.pricing import recommend_fares
from coachyard.plans.learning.refunds import predict_refunds
from coachyard.plans.learning.segments import RFM_COLUMNS, segment_members
from coachyard.plans.routes.performance import (
    approx_route_travellers,
    travellers_by_period,
)
from tests.support import assert_same_rows, run_sql, sample_folder, collect_sorted

TRAINING_END = datetime(2025, 7, 1)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    "job, label, least_area, tolerance",
    [
        (predict_low_load, "low_load", 0.75, 0.1),
        (predict_refunds, "refunded", 0.57, 0.02),
    ],
)
def test_holdout_auc_and_calibration(spark, scale, job, label, least_area, tolerance):
    scored = job(spark, sample_folder(scale)).toArrow().to_pandas()
    assert scored.probability.between(0, 1).all()
    assert area_under_curve(scored[label], scored.probability) >= least_area
    assert scored.probability.mean() == pytest.approx(
        scored[label].mean(), abs=tolerance
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_mean_baseline(spark, scale):
    source = sample_folder(scale)
    train_filter = f"upper(trip_status) = 'END' AND trip_date_time < '{TRAINING_END}'"
    sql = f"SELECT avg(passenger_count) FROM ({load_sql('trip_figures')}) WHERE {train_filter}"
    [(baseline,)] = collect_sorted(run_sql(source, sql))
    forecast = forecast_route_demand(spark, source).toArrow().to_pandas()
    error = (forecast.forecast_passengers - forecast.actual_passengers).abs().sum()
    assert (
        error
        <= 0.9
        * (forecast.trip_count * baseline - forecast.actual_passengers).abs().sum()
    )


@pytest.mark.parametrize(
    "job, truth",
    [
        (predict_low_load, "low_load"),
        (predict_refunds, "refunded"),
        (forecast_route_demand, "actual_passengers"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, awkward, awkward_rows, make_station, job, truth
):
    holdout_ids = {
        t["trip_id"]
        for t in awkward_rows["trips"]
        if t["trip_date_time"] >= TRAINING_END
    }
    ticket_ids = {
        t["ticket_id"] for t in awkward_rows["tickets"] if t["trip_id"] in holdout_ids
    }
    trips = [
        {**trip, "available_seats": 500} if trip["trip_id"] in holdout_ids else trip
        for trip in awkward_rows["trips"]
    ]
    details = awkward_rows["booking_details"]
    if job is predict_refunds:
        details = [
            {**row, "refund_id": 1} if row["ticket_id"] in ticket_ids else row
            for row in details
        ]
    else:
        holdout_details = (row for row in details if row["ticket_id"] in ticket_ids)
        details = details + [
            {**row, "booking_id": -1 - row["booking_id"]} for row in holdout_details
        ]
    perturbed = make_station(
        **{**awkward_rows, "trips": trips, "booking_details": details}
    )

    before = job(spark, awkward).toArrow()
    after = job(spark, perturbed).toArrow()
    assert collect_sorted(before, truth) != collect_sorted(after, truth)
    assert all(0 <= value < math.inf for value in before.columns[-1].to_pylist())
    assert_same_rows(
        before.drop_columns(truth), after.drop_columns(truth), tolerance=1e-4
    )


def test_saved_model_scores_new_trips(spark, awkward, output):
    predicted = predict_low_load(spark, awkward, output).drop("low_load")
    trips = Station.open(spark, awkward)["trips"]
    scored = score_low_load(Station.open(spark, output), trips).select(
        "trip_id", "probability"
    )
    assert scored.filter("probability BETWEEN 0 AND 1").count() == trips.count()
    assert_same_rows(scored.join(predicted, "trip_id", "left_semi"), predicted)


@pytest.mark.parametrize(
    "sensitivity, best_fare, basis",
    [
        (-5, 43, "PRICE_RESPONSE"),
        (-1, 65, "EDGE_OF_EXPERIENCE"),
        (0, 50, "NO_PRICE_RESPONSE"),
    ],
)
def test_fares_follow_known_demand_curve(
    spark, make_station, sensitivity, best_fare, basis
):
    """Seats sell with probability logistic(0.5 + sensitivity * markup), at fares of 35 to 65.

    Each trip also has two price outliers: an unsold free ticket and a sold, mispriced ticket.
    """
    trips, tickets, details = [], [], []
    for trip_id in range(280):
        markup = (trip_id % 7 - 3) / 10
        price = round(50 + 50 * markup)
        seats_sold = round(100 / (1 + math.exp(-0.5 - sensitivity * markup)))
        departure = datetime(2024, 1, 1) + timedelta(hours=223 * (trip_id // 7))
        trips.append(
            {"trip_id": trip_id, "trip_status": "End", "trip_date_time": departure}
        )
        for seat in range(100):
            tickets.append(
                {"ticket_id": len(tickets), "trip_id": trip_id, "price": price}
            )
            details += [tickets[-1]] * (seat < seats_sold)
        for outlier_price in (0, 5000):
            tickets.append(
                {"ticket_id": len(tickets), "trip_id": trip_id, "price": outlier_price}
            )
        details.append(tickets[-1])
    trips.append({"trip_id": 900, "trip_status": "Planning"})
    trips.append(
        {**trips[-1], "trip_id": 901, "end_terminal": "New", "distance": 2, "bus_id": 9}
    )
    other_tables = {"buses": [{"bus_capacity": 40}], "bookings": [{}]}
    source = make_station(
        trips=trips, tickets=tickets, booking_details=details, **other_tables
    )

    known_route, new_route = recommend_fares(spark, source).orderBy("trip_id").collect()
    assert (known_route.usual_fare, new_route.usual_fare) == (50, 100)
    assert float(known_route.recommended_fare) == pytest.approx(best_fare, abs=1)
    assert float(new_route.recommended_fare) == pytest.approx(2 * best_fare, abs=2)
    assert (known_route.basis, known_route.price_slope) == (
        basis,
        pytest.approx(sensitivity, abs=0.2),
    )
    assert 0 < known_route.slope_error < 0.2
    revenue_gain = known_route.expected_revenue - known_route.revenue_at_usual_fare
    assert revenue_gain > 0 if sensitivity else revenue_gain == pytest.approx(0)
    assert known_route.revenue_at_usual_fare == pytest.approx(40 * 50 * 0.62, rel=0.02)
    assert new_route.expected_revenue is None


def test_fares_are_unchanged_without_price_response(spark):
    fares = recommend_fares(spark, sample_folder("sf0.01"))
    assert set(
        collect_sorted(fares.selectExpr("basis", "recommended_fare - usual_fare"))
    ) == {("NO_PRICE_RESPONSE", 0)}


def test_every_planned_trip_gets_a_fare(spark, awkward, awkward_rows):
    trips = awkward_rows["trips"]
    planned_ids = [
        t["trip_id"] for t in trips if t["trip_status"].upper() == "PLANNING"
    ]
    fares = recommend_fares(spark, awkward).filter("recommended_fare > 0")
    assert collect_sorted(
        fares.filter("expected_load BETWEEN 0 AND 1"), "trip_id"
    ) == list(zip(planned_ids))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, scale):
    members = segment_members(spark, sample_folder(scale)).toArrow().to_pandas()
    features = np.log1p(members[list(RFM_COLUMNS)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(members.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == members.segment).mean() >= 0.9
    assert (
        sq_distances[members.index, members.segment].sum()
        <= 0.45 * (features**2).sum().sum()
    )


def test_segment_metrics_match_reference_sql(spark, awkward):
    members = segment_members(spark, awkward).filter("segment BETWEEN 0 AND 4")
    assert_same_rows(
        members.drop("segment"), run_sql(awkward, load_sql("member_figures"))
    )


def test_traveller_estimates_are_accurate_and_reproducible_from_sketches(
    spark, awkward, tmp_path
):
    for index, source in enumerate([awkward, sample_folder("sf0.1")]):
        output = str(tmp_path / str(index))
        estimates = collect_sorted(approx_route_travellers(spark, source, output))
        exact = collect_sorted(run_sql(source, load_sql("exact_route_travellers")))
        assert [row[:4] for row in estimates] == [row[:4] for row in exact]
        assert all(
            abs(a[4] - b[4]) <= max(2, 0.05 * b[4]) for a, b in zip(estimates, exact)
        )
        sketches = Station.open(spark, output)["traveller_sketches"]
        assert collect_sorted(travellers_by_period(sketches)) == estimates


def test_bus_assignment_matches_brute_force(spark, make_station, small_slices, output):
    rng = Random(3)
    fleets = {
        n: rng.choices([-1, 0, 2, 2, 4, 7], k=rng.randint(1, 5)) for n in range(25)
    }
    tables = defaultdict(list)
    demands = defaultdict(list)
    for company, fleet in fleets.items():
        for index, capacity in enumerate(fleet):
            bus = {
                "bus_id": company * 10 + index,
                "company_id": company,
                "bus_capacity": capacity,
            }
            tables["buses"].append(bus)
        for day in (1, 2):
            for passengers in rng.choices(range(9), k=rng.randint(1, 4)):
                trip = {
                    "trip_id": len(tables["trips"]),
                    "ticket_id": len(tables["trips"]),
                }
                tables["trips"].append(
                    {**bus, **trip, "trip_date_time": datetime(2026, 3, day, 9)}
                )
                tables["tickets"].append(trip)
                tables["booking_details"] += [
                    {**trip, "booking_id": n} for n in range(passengers)
                ]
                demands[company, date(2026, 3, day)].append(passengers)

    def solve_brute_force(fleet: list[int], loads: list[int]) -> tuple[int, int]:
        plans = (
            [capacity for capacity, load in zip(assignment, loads) if capacity >= load]
            for assignment in permutations(fleet + [-1] * len(loads), len(loads))
        )
        best_plan = min(
            plans, key=lambda capacities: (-len(capacities), sum(capacities))
        )
        return len(best_plan), sum(best_plan)

    assert collect_sorted(reassign_buses(spark, make_station(**tables), output)) == [
        (
            company,
            day,
            len(loads),
            len(loads) * fleets[company][-1],
            *solve_brute_force(fleets[company], loads),
        )
        for (company, day), loads in demands.items()
    ]
    plan = Station.open(spark, output)["bus_plan"].collect()
    buses_by_id = {bus["bus_id"]: bus for bus in tables["buses"]}
    assigned_trips = [row for row in plan if row.bus_id is not None]
    assert len(plan) == len(tables["trips"])
    assert len({(row.trip_day, row.bus_id) for row in assigned_trips}) == len(
        assigned_trips
    )
    for row in assigned_trips:
        assert buses_by_id[row.bus_id]["company_id"] == row.company_id
        assert (
            buses_by_id[row.bus_id]["bus_capacity"]
            == row.capacity
            >= row.passenger_count
        )


def test_bus_assignment_with_trips_skewed_to_one_day(spark, make_station, small_slices):
    source = make_station(
        buses=[{"bus_id": n, "bus_capacity": n % 2} for n in range(200)],
        trips=[{"trip_id": n} for n in range(300)],
        tickets=[{"trip_id": n, "ticket_id": n} for n in range(240)],
        booking_details=[{"ticket_id": n} for n in range(240)],
    )
    assert collect_sorted(reassign_buses(spark, source))[0][2:] == (300, 300, 160, 100)
