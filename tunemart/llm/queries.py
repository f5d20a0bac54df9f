"""Queries that apply the text operators to the corpus tables in a data directory and return auditable results."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from tunemart.llm.decontamination import find_contamination
from tunemart.llm.expressions import covered_length
from tunemart.llm.mixing import assign_round_robin_weights, plan_mix
from tunemart.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tunemart.llm.pii import find_personal_data
from tunemart.llm.quality import score_quality, train_quality_model
from tunemart.llm.repeats import remove_duplicate_substrings
from tunemart.llm.tables import is_held_out, read_table, read_training_labels
from tunemart.llm.toxicity import score_toxicity, train_toxicity_model
from tunemart.llm.url_filter import RULE_SCHEMA, classify_pages

BENCHMARK_CONTAMINATION_SQL = (
    resources.files(__package__) / "sql/benchmark_contamination.sql"
).read_text("utf-8")

BASE_KINDS = ("email", "ip", "card", "phone")
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for ``BASE_KINDS``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram shared with the benchmark, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.85 on three-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, weighted by ``SOURCE_WEIGHTS``, with at most two copies per document."""
    return plan_mix(
        documents,
        assign_round_robin_weights(documents, SOURCE_WEIGHTS),
        volume=1.5,
        max_repeats=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to ``standard_mix``, with its source's size and target."""
    plan = standard_mix(read_table(spark, data_dir, "documents"))
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, using a lexicon learned from the training split."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return score_toxicity(documents, model).select(*_prediction_columns(threshold=0.7))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a classifier fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return score_quality(documents, model).select(*_prediction_columns(threshold=0.5))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing every 50-byte substring that also occurs in an earlier document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        covered_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to its host's position in the link graph."""
    return classify_pages(
        read_table(spark, data_dir, "pages"),
        spark.createDataFrame(URL_RULES, RULE_SCHEMA),
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        is_held_out().alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
