"""Cluster listeners into segments by the time of day they listen."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    struct,
)

from tunemart.functions.clock import DAY_MS
from tunemart.operators.records import distinct_plays
from tunemart.schemas import DOUBLE, INT, columns
from tunemart.storage.parquet import literal_frame
from tunemart.storage.scratch import materialize
from tunemart.storage.table import overwrite_table

SHARE_COLUMNS = ("night_share", "morning_share", "afternoon_share", "evening_share")
CENTROIDS_SCHEMA = columns(segment=INT, **dict.fromkeys(SHARE_COLUMNS, DOUBLE))

_POINTS_PER_TASK = 500_000


def segment_listeners(
    log: DataFrame, model_dir: str, num_segments: int = 4
) -> DataFrame:
    """Return each listener's daypart shares and ``segment``, saving the centroids for assigning new users."""
    daypart_shares = materialize(compute_daypart_shares(log))
    return assign_segments(
        daypart_shares,
        overwrite_table(
            fit_centroids(daypart_shares, num_segments), f"{model_dir}/centres"
        ),
    )


def compute_daypart_shares(log: DataFrame) -> DataFrame:
    """Compute the share of each user's plays in each six-hour period of the UTC day."""
    daypart = floor(pmod("ts", lit(DAY_MS)) / (DAY_MS // len(SHARE_COLUMNS)))
    return (
        distinct_plays(log, required=("userid", "ts"))
        .groupBy(col("userid").alias("user_id"))
        .agg(
            *(
                (count_if(daypart == index) / count("*")).alias(name)
                for index, name in enumerate(SHARE_COLUMNS)
            )
        )
    )


def fit_centroids(daypart_shares: DataFrame, num_segments: int) -> DataFrame:
    """Fit k-means centroids to the daypart shares and number them in sorted order."""
    points = daypart_shares.groupBy(*SHARE_COLUMNS).count()
    point_count = points.count()
    if point_count <= num_segments:
        centroids = sorted(points.select(*SHARE_COLUMNS).collect())
    else:
        # K-means initialization samples per partition, so make partitioning and row order depend only on the data.
        partitioned = points.repartition(
            point_count // _POINTS_PER_TASK + 1, *SHARE_COLUMNS
        ).sortWithinPartitions(*SHARE_COLUMNS)
        k_means = KMeans(
            k=num_segments,
            weightCol="count",
            initSteps=num_segments,
            maxIter=100,
            seed=1,
        )
        model = k_means.fit(
            partitioned.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
        )
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return literal_frame(
        daypart_shares.sparkSession,
        [(segment_id, *centroid) for segment_id, centroid in enumerate(centroids)],
        CENTROIDS_SCHEMA,
    )


def assign_segments(daypart_shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``segment`` whose centroid is nearest to each user's daypart shares."""
    distances = [
        struct(
            sum((col(name) - centroid[name]) ** 2 for name in SHARE_COLUMNS),
            lit(centroid.segment).alias("segment"),
        )
        for centroid in centroids.collect()
    ]
    nearest_segment = (
        array_min(array(*distances))["segment"] if distances else lit(None).cast(INT)
    )
    return daypart_shares.withColumn("segment", nearest_segment)
