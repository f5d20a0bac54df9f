"""The two raw JSON feeds: activity logs and song metadata."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from tunemart.schemas import LOG_KEYS, LOG_RECORD, SONG_RECORD


@dataclass(frozen=True)
class Feed:
    """The file locations and record schemas of a raw feed.

    ``keys`` and ``record`` are the raw and parsed schemas, with the same fields in the same order.
    ``layout`` is a glob that matches the expected files and excludes others, such as backups and retry directories.
    ``small_files`` marks a feed with one record per file, whose files are read whole rather than line by line.
    """

    name: str
    keys: StructType
    record: StructType
    prefix: str
    layout: str
    packed_table: str
    small_files: bool = False


LOGS = Feed(
    "log", LOG_KEYS, LOG_RECORD, "log_data/", "log_data/*/*/*.json", "log_lines"
)
SONGS = Feed(
    "song",
    SONG_RECORD,
    SONG_RECORD,
    "song_data/",
    "song_data/*/*/*/*.json",
    "song_files",
    small_files=True,
)
FEEDS = (LOGS, SONGS)
