"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Every stage takes a SparkSession, the output of the previous stage, and the data directory containing
the labels and benchmark tables. See each operator for how it handles nulls, empty texts, duplicate
rows and empty tables. Extra columns are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tunemart.llm.decontamination import drop_contaminated
from tunemart.llm.mixing import apply_mix
from tunemart.llm.near_duplicates import drop_near_duplicates
from tunemart.llm.pii import redact_personal_data
from tunemart.llm.quality import filter_by_quality, train_quality_model
from tunemart.llm.queries import standard_mix
from tunemart.llm.tables import read_table, read_training_labels
from tunemart.storage.scratch import materialize_and_release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars``. No documents are dropped."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, numbering each document's copies in ``copy``."""
    return apply_mix(docs, standard_mix(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(docs, stage(spark, docs, sf_dir))
    return docs
