"""Models for allocating monthly subscription revenue to artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tunemart.functions.clock import utc_month
from tunemart.operators.joins import lookup_join
from tunemart.operators.records import distinct_plays, filter_valid_timestamps
from tunemart.storage.scratch import materialize


def compute_payout_shares(log: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of paid plays under two payout models. Each sums to 1 per month.

    ``pro_rata_share`` weights all plays equally, so high-volume accounts have a large effect on payouts.
    ``user_centric_share`` weights all paying listeners equally and splits each weight in proportion to their plays.
    """
    plays = distinct_plays(
        filter_valid_timestamps(log).filter(col("level") == "paid"),
        required=("ts", "userid", "artist"),
    )
    user_artist_counts = materialize(
        plays.groupBy(utc_month("ts").alias("month_start"), "userid", "artist").count()
    )
    user_totals = user_artist_counts.groupBy("month_start", "userid").agg(
        F.sum("count").alias("user_plays")
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.sum("user_plays").alias("all_plays"), count("*").alias("all_users")
    )
    artist_totals = (
        lookup_join(user_artist_counts, user_totals, ["month_start", "userid"], "inner")
        .groupBy("month_start", "artist")
        .agg(
            F.sum("count").alias("paid_plays"),
            count("*").alias("paying_listeners"),
            F.sum(col("count") / col("user_plays")).alias("subscriptions"),
        )
    )
    return lookup_join(artist_totals, monthly_totals, ["month_start"]).select(
        "month_start",
        "artist",
        "paid_plays",
        "paying_listeners",
        (col("paid_plays") / col("all_plays")).alias("pro_rata_share"),
        (col("subscriptions") / col("all_users")).alias("user_centric_share"),
    )
