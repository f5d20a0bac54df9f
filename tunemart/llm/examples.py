"""Build a bounded sample of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tunemart.llm.expressions import null_to_empty
from tunemart.operators.joins import lookup_join


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_examples`` documents, sampled by id hash.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate ids
    resolve to the maximum label and the lexicographically smallest text.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = lookup_join(
        valid_labels, documents.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
