"""Mix sources to target weights with balanced sampling (Deville and Tillé, "The Cube Method", 2004).

A source sampled at a rate of 1.3 contributes every document once, plus a second copy with probability 0.3.
Independent draws would miss the target through sampling variance. Instead, the inclusion probabilities follow
a random walk that preserves the expected word and document counts, until nearly all are 0 or 1.

Sources of any size are split into blocks that run this flight phase independently. Undecided documents are
pooled across blocks and the phase repeats, leaving at most a dozen per source for the landing phase.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.random import Generator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tunemart.functions.numbers import sum_if
from tunemart.llm.expressions import null_to_empty
from tunemart.operators.joins import lookup_join, size_aware_lookup_join
from tunemart.operators.ordered import with_global_row_number
from tunemart.storage.scratch import materialize, materialize_with_metrics

_NUM_CONSTRAINTS = 2
_LANDING_SIZE = 12
_LANDING_TRIES = 8
_EPSILON = 1e-9


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources in code point order and null last."""
    sources = materialize(documents.select("source").distinct())
    weight = lit([float(weight) for weight in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return with_global_row_number(sources, [asc_nulls_last("source")], "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each document row.

    Sizes count words separated by ASCII whitespace; null text has size 0. A budget of ``volume`` times the
    total word count is split across sources by ``weight``, which defaults to 0. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed. Sampled word counts are within
    one document of the target, and the plan is deterministic for the same rows and seed.

    Null sources and ids are treated as ordinary values. Rows with the same id, source and size are all
    counted and get the same number of copies. Other columns are ignored.
    """
    if block_rows < 2 * _NUM_CONSTRAINTS:
        raise ValueError(f"a block must hold at least {2 * _NUM_CONSTRAINTS} rows")
    units = materialize(
        documents.groupBy("doc_id", "source", _size().alias("size")).agg(
            count("*").alias("rows")
        )
    )
    targets = materialize(_allocate_targets(units, weights, volume, max_repeats))
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    n_blocks = ceil(col("units") / block_rows)
    undecided = size_aware_lookup_join(
        units.withColumn("stratum", _stratum()), targets, ["stratum"]
    ).select(
        *units.columns,
        "source_size",
        "target",
        sampling_rate.alias("copies"),
        n_blocks.alias("blocks"),
    )

    decided, is_integer = [], col("copies") % 1 == 0
    while True:
        block_id = pmod(xxhash64("doc_id", "size", lit(len(decided))), col("blocks"))
        seeded = undecided.withColumn(
            "seed", xxhash64("source", block_id, lit(len(decided)), lit(seed))
        )
        sampled, metrics = materialize_with_metrics(
            seeded.groupBy("source", "seed").applyInArrow(_sample_block, seeded.schema),
            open=count_if(~is_integer),
        )
        decided.append(sampled.filter(is_integer))
        if not metrics["open"]:
            break
        undecided = sampled.filter(~is_integer).withColumn(
            "blocks", ceil(col("blocks") * _NUM_CONSTRAINTS / block_rows)
        )

    exploded = reduce(DataFrame.unionByName, decided).withColumn(
        "row", explode(sequence(lit(1), "rows"))
    )
    return exploded.select(
        "doc_id", "source", "size", "source_size", "target", col("copies").cast("int")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit the planned number of copies of each row, numbered from 1 in ``copy``."""
    copy_counts = plan.filter(col("copies") > 0).select(
        struct("doc_id", "source", "size").alias("unit"), "copies"
    )
    keyed = documents.drop("copy").select(
        struct("doc_id", "source", _size().alias("size")).alias("unit"),
        struct("*").alias("row"),
    )
    selected = size_aware_lookup_join(
        keyed, materialize(copy_counts.distinct()), ["unit"], "inner"
    )
    return selected.select("row.*", explode(sequence(lit(1), "copies")).alias("copy"))


def _size() -> Column:
    return regexp_count(null_to_empty("text"), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _stratum() -> Column:
    """Wrap ``source`` in a struct to form a null-safe join key."""
    return struct("source")


def _allocate_targets(
    units: DataFrame, weights: DataFrame, volume: float, max_repeats: int
) -> DataFrame:
    """Allocate word targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    source_sizes = units.groupBy(_stratum().alias("stratum")).agg(
        F.sum(col("size") * col("rows")).alias("source_size"), count("*").alias("units")
    )
    source_weights = weights.groupBy(_stratum().alias("stratum")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources, metrics = materialize_with_metrics(
        lookup_join(source_sizes, source_weights, ["stratum"]).fillna({"weight": 0.0}),
        words=F.sum("source_size"),
    )
    cap = col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = cap <= scale * col("weight")
        capped_words, uncapped_weight = sources.agg(
            sum_if(is_capped, cap), sum_if(~is_capped, "weight")
        ).first()
        next_scale = (
            (volume * metrics["words"] - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, scale * col("weight"))).drop(
                "weight"
            )
        scale = next_scale


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on a block. A source's final block stops early and runs the landing phase, keeping the best attempt."""
    block = block.sort_by([("size", "descending"), ("doc_id", "ascending")])
    rng = np.random.default_rng(abs(block["seed"][0].as_py()))
    probs, base_copies = np.modf(block["copies"].to_numpy())
    row_counts = block["rows"].to_numpy().astype(float)
    word_counts = row_counts * block["size"].to_numpy()
    if block["blocks"][0].as_py() > 1:
        extra_copies = _run_flight_phase(
            probs, row_counts, word_counts, rng, _NUM_CONSTRAINTS
        )
    else:
        attempts = (
            _run_flight_phase(probs, row_counts, word_counts, rng, _LANDING_SIZE)
            for _ in range(_LANDING_TRIES)
        )
        extra_copies = min(
            (
                _run_landing_phase(attempt, row_counts, word_counts)
                for attempt in attempts
            ),
            key=lambda sample: abs((sample - probs) @ word_counts),
        )
    return block.set_column(
        block.column_names.index("copies"),
        block.field("copies"),
        pa.array(base_copies + extra_copies),
    )


def _run_flight_phase(
    probs: np.ndarray,
    row_counts: np.ndarray,
    word_counts: np.ndarray,
    rng: Generator,
    max_undecided: int,
) -> np.ndarray:
    """Move triples of fractional probabilities along the null space of both constraints until one per triple is 0 or 1.

    Each triple steps forward or backward at random, weighted to preserve every probability's expected value.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero(probs % 1)) > max_undecided:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        direction = np.cross(row_counts[triples], word_counts[triples])
        current = probs[triples]
        same_size = ~direction.any(axis=1)
        direction[same_size] = np.cross(row_counts[triples[same_size]], (0, 0, 1))
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(len(triples)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _EPSILON, updated.round(), updated
        )
    return probs


def _run_landing_phase(
    probs: np.ndarray, row_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Round the remaining probabilities to minimize word count error while keeping the document count balanced."""
    undecided = np.flatnonzero(probs % 1)
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = roundings - probs[undecided]
    violates_row_count = abs(deltas @ row_counts[undecided]) > row_counts.max()
    probs[undecided] = roundings[
        np.lexsort((abs(deltas @ word_counts[undecided]), violates_row_count))[0]
    ]
    return probs
