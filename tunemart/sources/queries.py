"""Entry points for running the raw file jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.operators.joins import union_with_label
from tunemart.sources.feeds import FEEDS
from tunemart.sources.inference import profile_json_keys
from tunemart.sources.packing import summarize_by_folder, pack_song_files
from tunemart.sources.raw_files import read_texts
from tunemart.storage.scratch import create_scratch_folder


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and types in both raw feeds to reveal schema drift and mixed types."""
    return union_with_label(
        {
            feed.name: profile_json_keys(read_texts(spark, data_dir, feed))
            for feed in FEEDS
        },
        "source",
    )


def compact_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the song files into a few large files and summarize them by source folder."""
    return summarize_by_folder(
        pack_song_files(spark, data_dir, create_scratch_folder(spark, "packed"))
    )
