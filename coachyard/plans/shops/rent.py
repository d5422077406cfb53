"""Rent arrears reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import RUN_TIME
from coachyard.functions.money import total
from coachyard.functions.times import DatetimeLike, moment
from coachyard.schema.tables import RENTAL_COLLECTIONS
from coachyard.sources.staged import read_loaded_or_staged
from coachyard.sources.station import Station


def shop_rent_arrears(
    spark: SparkSession, source: str, *, run_time: DatetimeLike = RUN_TIME
) -> DataFrame:
    """Return billed and unpaid totals and the oldest unpaid bill's age for each shop in arrears.

    Only the status identifies a paid bill. The payment date is unreliable because it has a default.
    """
    bills = read_loaded_or_staged(
        Station.open(spark, source), RENTAL_COLLECTIONS, run_time
    )
    is_unpaid = "upper(collection_status) != 'PAID'"
    oldest_unpaid_date = F.expr(f"min(issued_date) FILTER (WHERE {is_unpaid})")
    return (
        bills.groupBy("shop_id")
        .agg(
            F.count("*").alias("bill_count"),
            total("collection_amount").alias("billed"),
            F.expr(f"count_if({is_unpaid}) AS unpaid_count"),
            total(f"if({is_unpaid}, collection_amount, 0)").alias("arrears"),
            F.datediff(moment(run_time), oldest_unpaid_date).alias("days_outstanding"),
        )
        .filter("unpaid_count > 0")
    )
