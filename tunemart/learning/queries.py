"""Entry points that train the models on a data directory. Each writes its artifacts to a new scratch folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tunemart.learning.embeddings import compute_song_embeddings
from tunemart.learning.forecast import forecast_hourly_plays
from tunemart.learning.propensity import predict_churn, predict_upgrades
from tunemart.learning.recommendations import recommend
from tunemart.learning.segments import segment_listeners
from tunemart.sources.deliveries import read_log
from tunemart.storage.scratch import create_scratch_folder
from tunemart.storage.table import overwrite_table


def song_recommendations(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2019, 1, 1)
) -> DataFrame:
    """Recommend ten unplayed tracks per listener, training on plays before the cutoff."""
    return recommend(
        read_log(spark, data_dir), cut, create_scratch_folder(spark, "recommendations")
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return segment_listeners(
        read_log(spark, data_dir), create_scratch_folder(spark, "segments")
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, cut: date = date(2019, 1, 1)
) -> DataFrame:
    """Predict which of the previous month's listeners will have no plays in the month after the cutoff."""
    return predict_churn(
        read_log(spark, data_dir), cut, create_scratch_folder(spark, "churn")
    )


def upgrade_propensity(
    spark: SparkSession, data_dir: str, cut: date = date(2019, 1, 1)
) -> DataFrame:
    """Predict each free user's probability of subscribing in the month after the cutoff."""
    return predict_upgrades(
        read_log(spark, data_dir), cut, create_scratch_folder(spark, "upgrades")
    )


def hourly_play_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2019, 1, 18)
) -> DataFrame:
    """Return forecast and actual hourly play counts for the two weeks after the cutoff."""
    return forecast_hourly_plays(
        read_log(spark, data_dir), cut, create_scratch_folder(spark, "forecast")
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each played song from its session neighbours, for radio and similar-song search."""
    return overwrite_table(
        compute_song_embeddings(read_log(spark, data_dir)),
        create_scratch_folder(spark, "embeddings"),
    )
