"""Member segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import RUN_TIME
from coachyard.functions.money import total
from coachyard.functions.times import DatetimeLike, moment
from coachyard.operators.sales import get_booking_fares
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

RFM_COLUMNS = ("idle_days", "booking_count", "fare_total")


def segment_members(
    spark: SparkSession,
    source: str,
    *,
    run_time: DatetimeLike = RUN_TIME,
    segments: int = 5,
) -> DataFrame:
    """Cluster members with k-means on booking recency, frequency and monetary value.

    Features are log-transformed and standardized so that high-volume accounts (the ticket counter
    and agencies) don't dominate the clustering.
    """
    members = materialize(
        get_booking_fares(Station.open(spark, source))
        .groupBy("member_id")
        .agg(
            F.datediff(moment(run_time), F.max("booking_date_time")).alias("idle_days"),
            F.count("*").alias("booking_count"),
            total("fares").alias("fare_total"),
        )
    )
    log_features = [F.expr(f"log1p(greatest({column}, 0))") for column in RFM_COLUMNS]
    stats = members.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).first()
    standardized = [
        (x - mean) / stddev for x, (mean, stddev) in zip(log_features, stats) if stddev
    ]
    if not standardized:
        return members.withColumn("segment", F.lit(0))
    features = members.withColumn("features", array_to_vector(F.array(*standardized)))
    model = KMeans(
        k=segments, seed=0, maxIter=50, tol=1e-2, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")
