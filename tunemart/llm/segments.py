"""Narrowing a search for repeated strings of one length down to the places where one can be.

The anchor of a string is the least hash among its substrings of half that length. Equal strings have
equal anchors. A segment is a run of consecutive strings that have one anchor and all overlap, so a text
has one for about every quarter of the length. A segment whose anchor occurs nowhere else holds no repeat,
and one that a smaller document has too is a repeat as a whole. Only the others stay open.

There is a segment for every dozen or so bytes of the corpus. They travel as packed records, because as
rows they would outweigh the texts several times.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tunemart.llm.arrays import (
    GOLDEN_RATIO_64,
    blocks,
    concat_ranges,
    sliding_uint64,
    hash_spans,
    concat_bytes,
    mix64,
)
from tunemart.session import get_parallelism

# A segment waits, alone with its anchor or not, until it is settled as open or as a copy.
_ALONE, _ACCOMPANIED, _OPEN, _COPY = range(4)
_RECORD_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("digest", "u8"),
        ("doc_id", "i8"),
        ("version", "i8"),
        ("start", "i4"),
        ("strings", "i4"),
        ("state", "u1"),
    ]
)
_BYTES_PER_BUCKET = 8 << 20
_BYTES_PER_CHUNK = 8 << 20
_BUCKETS_PER_TASK = 8
# A parcel is cut into this many pieces at most. More buckets than that are reached in several hops.
_FAN_OUT = 1 << 14
_RECORDS_AT_ONCE = 1 << 20
# Of one anchor, only this many segments wait to meet further ones. The rest are open in any case, and just go on.
_WAITING = 16


def find_shared_segments(texts: DataFrame, length: int) -> DataFrame:
    """The segments of ``texts`` (``doc_id``, ``version``, ``content``) that can hold a repeat of 16 bytes or more.

    Each has its ``anchor``, ``doc_id``, ``version``, the ``start`` and number of its ``strings``, and
    whether it is a ``copy`` of a segment in a smaller document, by a 64-bit digest.
    """
    total = texts.agg(F.sum(octet_length("content"))).first()[0] or 0
    tasks = max(
        get_parallelism(texts.sparkSession),
        math.ceil(total / _BYTES_PER_BUCKET / _BUCKETS_PER_TASK),
    )
    buckets = _BUCKETS_PER_TASK * tasks
    spans = [1]
    while spans[0] * _FAN_OUT < buckets:
        spans.insert(0, spans[0] * _FAN_OUT)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parcel in (
                batch[rows] for rows in blocks(batch["content"], _BYTES_PER_CHUNK)
            ):
                parts = [
                    _build_segment_records(parcel[rows], length, buckets)
                    for rows in blocks(parcel["content"])
                ]
                yield _partition_records(
                    _resolve_pending_records(np.concatenate(parts)), buckets, spans[0]
                )

    # A task that is run again must route its records as before, so its parcels may not depend on the order of rows.
    in_order = texts.select("doc_id", "version", "content").sortWithinPartitions(
        "doc_id", "version"
    )
    parcels = in_order.mapInArrow(send, "bucket bigint, records binary")
    for span in spans[1:]:
        arrivals = parcels.repartition(tasks, "bucket").groupBy("bucket")
        parcels = arrivals.applyInArrow(
            _make_repartitioner(buckets, span), parcels.schema
        )
    schema = "anchor bigint, doc_id bigint, version bigint, start int, strings int, copy boolean"
    return (
        parcels.repartition(tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_resolve_bucket, schema)
    )


def _compute_anchors(content: np.ndarray, length: int) -> np.ndarray:
    """The anchor of the string at each offset."""
    half, words = length // 2, sliding_uint64(content)
    hashes = np.zeros(len(content) - half + 1, np.uint64)
    for offset in (*range(0, half - 8, 8), half - 8):
        hashes = (
            (hashes >> np.uint64(32)) ^ hashes ^ words[offset : offset + len(hashes)]
        ) * GOLDEN_RATIO_64
    covered = half
    while covered < length:
        step = min(covered - half + 1, length - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _build_segment_records(
    texts: pa.RecordBatch, length: int, buckets: int
) -> np.ndarray:
    """The records of texts that are all at least ``length`` bytes long."""
    content, bounds = concat_bytes(texts["content"])
    anchors = _compute_anchors(content, length)
    changes = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    changes[bounds[:-1]] = True
    firsts = np.flatnonzero(changes)
    owners = np.searchsorted(bounds, firsts, "right") - 1
    stops = np.minimum(
        np.append(firsts[1:], len(anchors)), bounds[owners + 1] - length + 1
    )

    pieces = np.maximum(stops - firsts + length - 1, 0) // length
    starts = np.repeat(firsts, pieces) + length * concat_ranges(pieces)
    owners = np.repeat(owners, pieces)
    records = np.zeros(len(starts), _RECORD_DTYPE)
    records["anchor"] = mix64(anchors[starts]) % np.uint64(buckets << 32)
    records["start"] = starts - bounds[owners]
    records["strings"] = np.minimum(np.repeat(stops, pieces) - starts, length)
    records["digest"] = hash_spans(
        content, starts, starts + records["strings"] + length - 1
    )
    for name in ("doc_id", "version"):
        records[name] = texts[name].to_numpy()[owners]
    return records


def _resolve_pending_records(records: np.ndarray) -> np.ndarray:
    """Compare waiting records with each other. Each anchor keeps one waiting at least, which remembers its company."""
    accompanied = records["anchor"][records["state"] == _ACCOMPANIED]
    distinct, kind = np.unique(
        records["digest"] ^ mix64(records["anchor"].astype(np.uint64)),
        return_inverse=True,
    )
    smallest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(smallest, kind, records["doc_id"])
    originals = np.flatnonzero(records["doc_id"] == smallest[kind])
    originals = originals[np.argsort(records["anchor"][originals])]

    anchors, counts = np.unique(records["anchor"][originals], return_counts=True)
    waits_as = np.where(counts > 1, _ACCOMPANIED, _ALONE)
    waits_as[np.searchsorted(anchors, accompanied)] = _ACCOMPANIED
    records["state"] = _COPY
    records["state"][originals] = np.where(
        concat_ranges(counts) < _WAITING, np.repeat(waits_as, counts), _OPEN
    )
    return records


def _partition_records(records: np.ndarray, buckets: int, span: int) -> pa.RecordBatch:
    """Pack waiting records for the buckets of their anchors. Those that are settled already are spread evenly.

    All records for ``span`` neighbouring buckets go to one of them, which passes them on.
    """
    targets = np.where(
        records["state"] < _OPEN,
        records["anchor"] >> 32,
        _hash_to_buckets(records["doc_id"], buckets),
    )
    targets = (
        targets // span * span
        + int(mix64(records["doc_id"].astype(np.uint64)).sum()) % span
    )
    order = np.argsort(targets << 32 | records["doc_id"] & 0xFFFFFFFF)
    present, firsts = np.unique(targets[order], return_index=True)
    packed = [
        _serialize_records(part) for part in np.split(records.take(order), firsts[1:])
    ]
    return pa.record_batch({"bucket": present, "records": packed})


def _make_repartitioner(buckets: int, span: int) -> Callable[[pa.Table], pa.Table]:
    def pass_on(parcels: pa.Table) -> pa.Table:
        return pa.table(
            _partition_records(_deserialize_records(parcels["records"]), buckets, span)
        )

    return pass_on


def _resolve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sift whenever many records have come, so that no anchor, however common, piles up in memory."""
    waiting, arrived = [], 0
    for batch in batches:
        records = _deserialize_records(batch["records"])
        yield _to_record_batch(records[records["state"] >= _OPEN])
        waiting.append(records[records["state"] < _OPEN])
        if (arrived := arrived + len(records)) > _RECORDS_AT_ONCE:
            records = _resolve_pending_records(np.concatenate(waiting))
            yield _to_record_batch(records[records["state"] >= _OPEN])
            waiting = [records[records["state"] < _OPEN]]
            arrived = 0
    records = _resolve_pending_records(np.concatenate(waiting))
    yield _to_record_batch(records[records["state"] != _ALONE])


def _to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    fields = {
        name: records[name].copy()
        for name in ("anchor", "doc_id", "version", "start", "strings")
    }
    return pa.record_batch({**fields, "copy": records["state"] == _COPY})


def _hash_to_buckets(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(doc_ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _serialize_records(records: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which lets the shuffle compress those that hardly vary."""
    return records.view(np.uint8).reshape(-1, _RECORD_DTYPE.itemsize).T.tobytes()


def _deserialize_records(parcels: pa.Array) -> np.ndarray:
    planes = [
        np.frombuffer(parcel.as_buffer(), np.uint8).reshape(_RECORD_DTYPE.itemsize, -1)
        for parcel in parcels
    ]
    return np.concatenate([plane.T.ravel() for plane in planes]).view(_RECORD_DTYPE)
