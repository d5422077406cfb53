"""Fare models: per-company distance tariffs and fare recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.functions.money import TOTAL_TYPE, safe_divide
from coachyard.functions.statuses import ENDED, PLANNING, trip_has_status
from coachyard.operators.joins import read_with_merge_hint
from coachyard.operators.models import LOGISTIC, Feature, ModelSpec
from coachyard.operators.quantiles import price_percentiles
from coachyard.operators.sales import get_ticket_occupancy
from coachyard.plans.learning.demand import CALENDAR
from coachyard.schema.tables import ROUTE
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

# ``markup`` is tanh(price / baseline fare - 1): about 0.1 at 10% above baseline, bounded by 1.
SALE_MODEL = ModelSpec(
    "sale",
    LOGISTIC,
    (*CALENDAR, Feature("markup", "markup")),
    {"route": ROUTE},
    shrinkage=10,
)
BUS_CLASS_KEY = ["company_id", "bus_type"]
# At this markup the sample weight is a quarter of that at the baseline fare, and decays beyond it.
MAX_TRUSTED_MARKUP = 0.5
# A price response is significant if its slope is this many standard errors below 0.
Z_SCORE_THRESHOLD = 2


def fit_fare_by_distance(spark: SparkSession, source: str) -> DataFrame:
    """Fit a least-squares regression of ticket price on distance per company and bus type.

    Tickets are aggregated per trip before any join. The sums are integers, in hundredths, and are
    centred before the cast to double, so a constant price or distance has exactly zero variance.
    """
    station = Station.open(spark, source)
    integer_type = "decimal(38,0)"
    trip_totals = (
        station["tickets"]
        .groupBy("trip_id")
        .agg(
            F.expr("count(*) AS tickets"),
            F.expr(f"cast(sum(price) * 100 AS {integer_type}) AS cents"),
            F.expr(
                f"cast(sum(price * price) * 10000 AS {integer_type}) AS squared_cents"
            ),
        )
    )
    sums = (
        station["trips"]
        .filter("distance > 0")
        .selectExpr(
            "trip_id", "bus_id", f"cast(distance * 100 AS {integer_type}) AS length"
        )
        .join(trip_totals, "trip_id")
        .join(station["buses"], "bus_id")
        .groupBy("company_id", F.upper("bus_type").alias("bus_type"))
        .agg(
            F.expr("sum(tickets) AS n"),
            F.expr("sum(tickets * length) AS x"),
            F.expr("sum(cents) AS y"),
            F.expr("sum(tickets * length * length) AS xx"),
            F.expr("sum(length * cents) AS xy"),
            F.expr("sum(squared_cents) AS yy"),
        )
    )
    moments = sums.selectExpr(
        "*",
        _centred_product_sum_sql("x", "x"),
        _centred_product_sum_sql("x", "y"),
        _centred_product_sum_sql("y", "y"),
    )
    return moments.selectExpr(
        "company_id",
        "bus_type",
        "n AS ticket_count",
        "(double(y) - try_divide(s_xy, s_xx) * double(x)) / n / 100 AS base_fare",
        "try_divide(s_xy, s_xx) AS rate_per_km",
        "try_divide(s_xy * s_xy, s_xx * s_yy) AS r_squared",
    )


def _centred_product_sum_sql(a: str, b: str) -> str:
    """Return SQL for sum(ab) - sum(a) sum(b) / n, dividing only the remainders of the two means."""
    integer_part = f"{a}{b} - ({a} div n) * {b} - ({b} div n) * ({a} % n)"
    return f"double({integer_part}) - double({a} % n) * double({b} % n) / n AS s_{a}{b}"


def recommend_fares(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Recommend the fare that maximizes expected revenue for each planned trip.

    A trip's baseline fare (``usual_fare``) is its route's median fare times its company's median
    premium for that bus type. The model fits sale probability against markup over the baseline,
    using all tickets of ended trips. Zero and mistyped prices are included, but the markup is
    bounded and outliers are down-weighted. ``price_slope`` and its ``slope_error`` are in log-odds
    per unit of markup.

    ``basis`` records how the fare was chosen:

    * NO_PRICE_RESPONSE: higher prices did not significantly reduce sales, so the baseline is kept;
    * PRICE_RESPONSE: the optimal fare is within the central 90% of historical markups;
    * EDGE_OF_EXPERIENCE: the optimal fare is outside that range and is clamped to the nearest bound.

    Both revenue columns assume every seat is on sale, and are null for trips without a bus.
    """
    station = Station.open(spark, source)
    buses = station["buses"].withColumn("bus_type", F.upper("bus_type"))
    trips = station["trips"].join(buses, "bus_id", "left")

    def train(release: Release) -> None:
        offers = materialize(_aggregate_ticket_offers(station).join(trips, "trip_id"))
        _fit_baseline_fares(release, offers)
        examples = materialize(
            _with_baseline_fare(
                release.station, offers.filter(trip_has_status(ENDED))
            ).selectExpr(
                "trip_id",
                "trip_date_time",
                *ROUTE,
                "round(zeroifnull(tanh(try_divide(price, usual_fare) - 1)), 2) AS markup",
                "sold / ticket_count AS label",
                "ticket_count",
                f"ticket_count / pow(1 + pow(markup / {MAX_TRUSTED_MARKUP}, 4), 2) AS weight",
            )
        )
        SALE_MODEL.fit(release, examples)
        release.concurrently(
            lambda: release.replace("markup_bounds", _compute_markup_bounds(examples)),
            lambda: release.replace(
                "slope_error", _compute_slope_standard_error(release.station, examples)
            ),
        )

    artifacts = JobOutput(station, output, "recommend_fares").publish(train)
    return score_fares(artifacts, trips.filter(trip_has_status(PLANNING)))


def score_fares(artifacts: Station, trips: DataFrame) -> DataFrame:
    """Recommend fares for trips joined to their buses, using the output of ``recommend_fares``."""
    slope = SALE_MODEL.weights(artifacts)["markup"]
    std_error = artifacts["slope_error"].first()[0]
    is_significant = std_error is not None and slope + Z_SCORE_THRESHOLD * std_error < 0
    min_percent, max_percent = (
        artifacts["markup_bounds"].first() if is_significant else (0, 0)
    )

    baseline_trips = _with_baseline_fare(artifacts, trips).withColumn(
        "markup", F.lit(0.0)
    )
    probability_sql = f"1 / (1 + exp(-score - {slope!r}D * tanh(percent / 100)))"
    best_candidate = F.expr(
        f"""array_max(transform(sequence({min_percent}, {max_percent}), percent -> struct(
            (1 + percent / 100) * {probability_sql} AS takings, percent, {probability_sql} AS chance)))"""
    )
    basis_sql = f"""CASE WHEN NOT {is_significant} THEN 'NO_PRICE_RESPONSE'
                     WHEN best.percent IN ({min_percent}, {max_percent}) THEN 'EDGE_OF_EXPERIENCE'
                     ELSE 'PRICE_RESPONSE' END AS basis"""
    fare = F.expr("usual_fare * (1 + best.percent / 100)")
    capacity_sql = "if(bus_capacity >= 0, bus_capacity, NULL)"
    return (
        SALE_MODEL.predict(artifacts, baseline_trips)
        .withColumn("best", best_candidate)
        .select(
            "trip_id",
            F.col("usual_fare").cast(TOTAL_TYPE),
            fare.cast(TOTAL_TYPE).alias("recommended_fare"),
            F.expr(basis_sql),
            F.lit(slope).alias("price_slope"),
            F.lit(std_error).cast("double").alias("slope_error"),
            F.expr("best.chance AS expected_load"),
            F.expr(f"{capacity_sql} * usual_fare * best.takings AS expected_revenue"),
            F.expr(
                f"{capacity_sql} * usual_fare * prediction AS revenue_at_usual_fare"
            ),
        )
    )


def _aggregate_ticket_offers(station: Station) -> DataFrame:
    """Count tickets offered and tickets ``sold`` in an existing booking, per trip and price."""
    bookings = read_with_merge_hint(station, "bookings")
    booked_lines = station["booking_details"].join(bookings, "booking_id", "left_semi")
    return (
        get_ticket_occupancy(station.with_tables(booking_details=booked_lines))
        .groupBy("trip_id", "price")
        .agg(F.count("*").alias("ticket_count"), F.count("passengers").alias("sold"))
    )


def _compute_markup_bounds(examples: DataFrame) -> DataFrame:
    """Return the 5th to 95th percentile range of ticket markups in percent, widened to include 0."""

    def percentile_sql(quantile: float) -> str:
        markup_sql = f"percentile(least(greatest(markup, -0.75), 0.99), {quantile}, ticket_count)"
        return f"int(round(atanh({markup_sql}) * 100))"

    return examples.selectExpr(
        f"least({percentile_sql(0.05)}, 0) AS lowest_percent",
        f"greatest({percentile_sql(0.95)}, 0) AS highest_percent",
    )


def _compute_slope_standard_error(artifacts: Station, examples: DataFrame) -> DataFrame:
    """Return the standard error of the markup coefficient, or null if the markup is constant.

    Sales within a trip are correlated, so this uses the sandwich estimator clustered by trip,
    unless the standard error that assumes independent sales is larger.
    """
    mean_markup = examples.selectExpr(
        "round(sum(weight * markup) / sum(weight), 9)"
    ).scalar()
    fitted = SALE_MODEL.predict(artifacts, examples).withColumn(
        "offset", F.col("markup") - mean_markup
    )
    trip_stats = fitted.groupBy("trip_id").agg(
        F.expr("sum(weight * (label - prediction) * offset) AS pull"),
        F.expr(
            "sum(weight * prediction * (1 - prediction) * offset * offset) AS information"
        ),
    )
    score_stddev_sql = "sqrt(greatest(sum(pull * pull), sum(information)))"
    return trip_stats.selectExpr(
        f"try_divide({score_stddev_sql}, sum(information)) AS slope_error"
    )


def _fit_baseline_fares(release: Release, offers: DataFrame) -> None:
    """Write median route fares, bus class premiums and fallback fares for unseen routes.

    Non-positive medians are dropped, so their route or class is priced as an unseen one.
    """
    medians = price_percentiles(offers, ROUTE, {"route_fare": 50}).drop("ticket_count")
    priced_offers = offers.join(
        release.replace("route_fares", medians.filter("route_fare > 0")), ROUTE
    )
    relative_prices = priced_offers.withColumn(
        "price", F.round(safe_divide("price", "route_fare"), 2)
    )
    premiums = price_percentiles(relative_prices, BUS_CLASS_KEY, {"premium": 50}).drop(
        "ticket_count"
    )
    fallback_fares = priced_offers.filter("distance > 0").agg(
        safe_divide("sum(route_fare)", "sum(distance)").alias("per_km"),
        safe_divide("sum(route_fare)", "count(*)").alias("flat"),
    )
    release.concurrently(
        lambda: release.replace("class_premiums", premiums.filter("premium > 0")),
        lambda: release.replace("new_route_fare", fallback_fares),
    )


def _with_baseline_fare(artifacts: Station, trips: DataFrame) -> DataFrame:
    rate_per_km, flat_fare = (
        F.lit(value).cast("double") for value in artifacts["new_route_fare"].first()
    )
    distance_fare = F.when(F.col("distance") > 0, F.col("distance") * rate_per_km)
    fare = F.coalesce("route_fare", distance_fare, flat_fare) * F.coalesce(
        "premium", F.lit(1)
    )
    return (
        trips.join(artifacts["route_fares"], ROUTE, "left")
        .join(artifacts["class_premiums"], BUS_CLASS_KEY, "left")
        .withColumn("usual_fare", F.round(fare, 2))
    )
