"""Activity reports: venue listings and web traffic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.arguments import literal
from marketlake.functions.arithmetic import safe_divide
from marketlake.functions.times import boundaries_between
from marketlake.functions.urls import get_url_host, get_url_parameter

MONTHS_PER_BITMASK = 62


def active_listings(
    periods_df: DataFrame, venues_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Count listed assets (``n_assets``) per venue as of each ``date_month``, monthly from ``start`` up to ``end``.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for open-ended periods.
    Each period is encoded as a bitmask of the months it covers, so an asset's overlapping periods
    merge in a simple aggregation, without a range join or exploding each period into months.
    """
    num_months = boundaries_between(start, end, "month")
    if num_months <= 0:
        raise ValueError(f"no month boundary lies between {start} and {end}")

    def index_to_date(index: Column) -> Column:
        return F.add_months(literal(start), index)

    def ceil_month_index(day: Column) -> Column:
        offset = (F.year(day) - start.year) * 12 + F.month(day) - start.month
        return F.least(
            F.greatest(offset + (index_to_date(offset) < day).cast("int"), F.lit(0)),
            F.lit(num_months),
        )

    stop_index = F.when(F.col("valid_to").isNull(), num_months).otherwise(
        ceil_month_index(F.col("valid_to"))
    )
    ranges_df = periods_df.dropna(subset=["coin_id", "venue_id", "valid_from"]).select(
        "venue_id",
        "coin_id",
        ceil_month_index(F.col("valid_from")).alias("first"),
        stop_index.alias("stop"),
    )

    def build_prefix_mask_sql(index_col: str) -> str:
        return f"(shiftleft(1L, least(greatest({index_col} - base, 0), {MONTHS_PER_BITMASK})) - 1)"

    masks_df = (
        ranges_df.filter("first < stop")
        .withColumn(
            "base",
            F.explode(
                F.sequence(F.lit(0), F.lit(num_months - 1), F.lit(MONTHS_PER_BITMASK))
            ),
        )
        .groupBy("venue_id", "coin_id", "base")
        .agg(
            F.expr(
                f"bit_or({build_prefix_mask_sql('stop')} - {build_prefix_mask_sql('first')})"
            ).alias("mask")
        )
    )
    counts_df = (
        masks_df.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(MONTHS_PER_BITMASK - 1)))
        )
        .filter("bit_get(mask, bit) = 1")
        .groupBy("venue_id", (F.col("base") + F.col("bit")).alias("index"))
        .count()
    )
    spine_df = venues_df.select(
        "venue_id",
        F.explode(F.sequence(F.lit(0), F.lit(num_months - 1))).alias("index"),
    )
    return spine_df.join(counts_df, ["venue_id", "index"], "left").select(
        index_to_date(F.col("index")).alias("date_month"),
        "venue_id",
        F.coalesce("count", F.lit(0)).alias("n_assets"),
    )


def campaign_traffic(visits_df: DataFrame) -> DataFrame:
    """Count distinct visits and visitors per day, host and campaign source. Duplicate visit events count once."""
    traffic_df = visits_df.groupBy(
        F.col("visited_at").cast("date").alias("visit_date"),
        get_url_host("page_url").alias("url_host"),
        get_url_parameter("page_url", "utm_source").alias("utm_source"),
    ).agg(
        F.count_distinct("visit_id").alias("n_visits"),
        F.count_distinct("visitor_id").alias("n_visitors"),
    )
    return traffic_df.withColumn(
        "visits_per_visitor", safe_divide("n_visits", "n_visitors")
    )
