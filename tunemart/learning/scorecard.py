"""Read and write a model's evaluation metrics on held-out data."""

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from tunemart.storage import files

logger = logging.getLogger(__name__)


def write_scorecard(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, Any]
) -> None:
    """Log the metrics and write them to the model directory."""
    logger.info("held-out quality of the model in %s: %s", model_dir, metrics)
    files.create_text(
        spark, f"{model_dir}/scorecard.json", json.dumps(metrics, indent=1)
    )


def read_scorecard(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Read the metrics saved in the model directory."""
    return json.loads(files.read_text(spark, f"{model_dir}/scorecard.json"))
