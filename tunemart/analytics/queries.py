"""Entry points that run each analytics report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.analytics import (
    affinity,
    audience,
    charts,
    engagement,
    payouts,
    sequences,
    sessions,
    sketches,
    traffic,
)
from tunemart.plans.user_updates import build_level_history
from tunemart.sources.deliveries import read_log, read_songs
from tunemart.storage.scratch import create_scratch_folder
from tunemart.storage.table import overwrite_table


def top_songs_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played catalog songs per month."""
    return charts.build_monthly_song_chart(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )


def artist_weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top twenty artists with their week-over-week rank change."""
    return charts.build_weekly_artist_chart(read_log(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played artists per location, with the lift over their overall play share."""
    return charts.rank_artists_by_location(read_log(spark, data_dir))


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popularity rank and cumulative play share of every catalog song, including unplayed songs."""
    return charts.compute_long_tail(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by weekday and hour, with separate columns for free and paid plays."""
    return traffic.count_plays_by_hour_of_week(read_log(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a rollup of plays, listeners and sessions by day, month and year, with a grand total."""
    return overwrite_table(
        traffic.build_calendar_rollup(read_log(spark, data_dir)),
        create_scratch_folder(spark, "rollup"),
    )


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of plays by client platform."""
    return traffic.compute_platform_shares(read_log(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour for capacity planning."""
    return traffic.compute_peak_concurrency(read_log(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's activity metrics, distinct song and artist counts, and top artist."""
    return audience.build_listener_profiles(read_log(spark, data_dir))


def star_audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of play and listener counts by gender, level and release decade."""
    return audience.build_audience_cube(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )


def artist_origin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by the ten-degree grid cell of the artist's coordinates."""
    return audience.build_artist_origin_grid(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, 7-day and 28-day active users, new users and stickiness."""
    return engagement.rolling_active_users(read_log(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for listener cohorts defined by the week of their first play."""
    return engagement.compute_weekly_retention(read_log(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's longest streak of consecutive active days and longest gap."""
    return engagement.streaks(read_log(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free listeners who view the offer, subscribe and make a paid play, in that order."""
    return engagement.build_subscription_funnel(read_log(spark, data_dir))


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly upgrades, downgrades and paying users at month end."""
    return engagement.compute_subscriber_movements(
        build_level_history(read_log(spark, data_dir), skip_conflicts=True)
    )


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's pro-rata and user-centric share of monthly subscription revenue."""
    return payouts.compute_payout_shares(read_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with start and end times, play and error counts, and entry and exit pages."""
    return sessions.summarize_sessions(read_log(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session duration percentiles by month and subscription status."""
    return sessions.estimate_duration_percentiles(read_log(spark, data_dir))


def shared_account_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent sessions."""
    return sessions.find_concurrent_sessions(read_log(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped before its halfway point."""
    return sequences.compute_skip_rates(read_log(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs most often played immediately after each song."""
    return sequences.rank_next_songs(read_log(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist transitions within sessions."""
    return sequences.compute_artist_pagerank(read_log(spark, data_dir))


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of catalog songs that co-occur in sessions, with their lift."""
    return affinity.find_frequent_song_pairs(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist pairs and triples that frequently co-occur in sessions, for seeding playlists."""
    return affinity.find_frequent_artist_sets(read_log(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like artist communities from session co-occurrence."""
    return affinity.detect_artist_communities(read_log(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listeners who play largely the same artists."""
    return affinity.find_similar_listeners(read_log(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and all-time distinct listeners from stored daily sketches."""
    daily_sketches = sketches.build_daily_listener_sketches(read_log(spark, data_dir))
    return sketches.estimate_listeners_by_period(
        overwrite_table(daily_sketches, create_scratch_folder(spark, "sketches"))
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs that account for at least 0.1% of all plays, using bounded memory."""
    return sketches.find_heavy_hitter_tracks(read_log(spark, data_dir))
