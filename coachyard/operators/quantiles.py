"""Exact quantiles computed from value counts, without collecting a group's values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachyard.operators.ordering import GroupOrder, running_sum


def price_percentiles(
    counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank price percentiles per group from ``(keys, price, ticket_count)`` rows.

    The window runs over distinct prices. A price has seven digits, so group size is bounded by the
    data type rather than by the number of tickets.
    """
    window = Window.partitionBy(*keys)
    histogram = counts.groupBy(*keys, "price").agg(
        F.sum("ticket_count").alias("tickets")
    )
    ranked = histogram.withColumns(
        {
            "reached": F.sum("tickets").over(window.orderBy("price")),
            "ticket_count": F.sum("tickets").over(window),
        }
    )
    return ranked.groupBy(*keys, "ticket_count").agg(
        *(
            F.expr(
                f"min(price) FILTER (WHERE reached * 100 >= ticket_count * {percent}) AS {name}"
            )
            for name, percent in percentiles.items()
        )
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median`` as the mean of its middle one or two non-null values."""
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    histogram = non_null_df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    order = GroupOrder(non_null_df, keys, [value_col])
    ranked = order.earlier(histogram, below=running_sum(F.col("copies")))
    ranked = order.later(ranked, above=running_sum(F.col("copies")))
    middle_values = ranked.filter("abs(below - above) <= copies")
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))
