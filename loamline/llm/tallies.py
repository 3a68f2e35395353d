"""Compute corpus-wide key counts and join them back to the documents that contain the keys.

With one key per word, a Spark row per key would be many times larger than the text. Documents are
therefore stored in blocks of a few megabytes. Each block pre-aggregates its keys, which prevents
hot keys, and shuffles them as packed request rows, one per *counter* (the reducer for a subset of
the keys). Spark groups the requests by counter, which responds with each key's total, and joins the
responses to the blocks. Positions are never shuffled because responses preserve the request order.

If there are more counters than the maximum fan-out, requests are routed over several hops.
Intermediate groups aggregate and forward keys just as blocks do, so rows stay densely packed and
groups stay small at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.llm import arrays
from loamline.llm.corpus import store

BLOCK_BYTES = 4 * 2**20
TEXT_BYTES_PER_COUNTER = 10 * 2**20
MAX_FAN_OUT = 8192

_BLOCK_SCHEMA = "block_id bigint, doc_ids array<bigint>, n_bytes bigint, content binary"
_MESSAGE_SCHEMA = "receiver bigint, sender bigint, packed binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"receiver": pa.int64(), "sender": pa.int64(), "packed": pa.binary()}
)


@dataclass(frozen=True)
class KeyCounts:
    """The sorted distinct ``keys`` of a set of items, with one ``counts`` array per metric.

    ``routes`` determines each key's counter. If the route is an independent hash, it adds to the
    effective number of bits in the key.
    """

    keys: np.ndarray
    routes: np.ndarray
    counts: list[np.ndarray]
    key_of_item: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        weights: Sequence[np.ndarray],
        routes: np.ndarray | None = None,
    ) -> KeyCounts:
        """Group items by their 64-bit key and sum each array in ``weights``."""
        order = np.argsort(keys)
        bounds = arrays.run_offsets(keys[order])
        first_indices = order[bounds[:-1]]
        key_of_item = np.empty(len(keys), np.int32)
        key_of_item[order] = arrays.segment_ids(bounds)
        counts = [arrays.segment_sums(weight[order], bounds) for weight in weights]
        routes = (
            arrays.mix64(keys[first_indices])
            if routes is None
            else routes[first_indices]
        )
        return cls(keys[first_indices], routes, counts, key_of_item)


@dataclass(frozen=True)
class Block:
    """A batch of documents and the lookup results joined to it so far."""

    docs: pa.RecordBatch
    answers: dict[str, list | None]
    fan_out: int

    def marks(self, name: str) -> np.ndarray:
        """Return a boolean mask of the documents marked under ``name``."""
        return np.isin(arrays.as_numpy(self.docs["doc_id"]), self.answers[name] or [])

    def totals(self, name: str, key_counts: KeyCounts) -> np.ndarray:
        """Return corpus-wide totals per item of the ``key_counts`` requested under ``name``."""
        return _parse_responses(key_counts, self.answers[name] or [], self.fan_out)


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus materialized in blocks, with keys partitioned across ``fan_out ** hops`` counters.

    ``directory`` maps each ``doc_id`` to its ``block_id``.
    """

    rows: DataFrame
    directory: DataFrame
    fan_out: int
    hops: int

    @classmethod
    def of(cls, docs: DataFrame) -> BlockedCorpus:
        """Pack documents with a unique ``doc_id`` and a ``text`` into blocks.

        The blocks are materialized so that task retries see identical data.
        """
        rows = store(docs.mapInArrow(partial(_pack_blocks, BLOCK_BYTES), _BLOCK_SCHEMA))
        n_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_counters = max(math.ceil(n_bytes / TEXT_BYTES_PER_COUNTER), parallelism, 2)
        hops = math.ceil(math.log(n_counters, MAX_FAN_OUT))
        directory = rows.select("block_id", F.explode("doc_ids").alias("doc_id"))
        fan_out = math.ceil(n_counters ** (1 / hops))
        return cls(rows.select("block_id", "content"), directory, fan_out, hops)

    def with_marks(self, name: str, marked_docs: DataFrame) -> BlockedCorpus:
        """Add column ``name`` with each block's IDs in ``marked_docs``. Only IDs are joined."""
        matched = self.directory.join(
            marked_docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        marks = matched.groupBy("block_id").agg(F.collect_list("doc_id").alias(name))
        return replace(self, rows=self.rows.join(marks, "block_id", "left"))

    def with_totals(
        self, name: str, count_keys: Callable[[Block], KeyCounts]
    ) -> BlockedCorpus:
        """Add column ``name`` with corpus-wide totals for each block's ``count_keys`` result."""
        fan_out, hops = self.fan_out, self.hops

        def request_totals(block: Block) -> pa.RecordBatch:
            block_id = block.docs["doc_id"][0].as_py()
            address = int(arrays.mix64(np.array([block_id]))[0])
            return _build_requests(
                count_keys(block), block_id, address, fan_out, hops, hops
            )

        responses = (
            self._answer(self.map(request_totals, _MESSAGE_SCHEMA), hops - 1)
            .groupBy(F.col("receiver").alias("block_id"))
            .agg(F.collect_list(F.struct("sender", "packed")).alias(name))
        )
        return replace(self, rows=self.rows.join(responses, "block_id", "left"))

    def map(self, compute: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``compute`` to each block and return the resulting rows."""
        return self.rows.mapInArrow(
            partial(_map_doc_blocks, compute, self.fan_out), schema
        )

    def _answer(self, requests: DataFrame, hops_left: int) -> DataFrame:
        by_receiver = requests.groupBy("receiver")
        if not hops_left:
            return by_receiver.applyInArrow(_respond_with_sums, _MESSAGE_SCHEMA)
        fan_out, hops = self.fan_out, self.hops

        def forward_requests(asked: pa.Table) -> pa.Table:
            address = asked["receiver"][0].as_py()
            forwarded = _build_requests(
                _merge_requests(asked)[0], address, address, fan_out, hops, hops_left
            )
            return pa.Table.from_batches([forwarded])

        def relay_responses(asked: pa.Table, responses: pa.Table) -> pa.Table:
            key_counts, bounds = _merge_requests(asked)
            return _build_responses(
                asked,
                bounds,
                _parse_responses(key_counts, responses.to_pylist(), fan_out),
            )

        responses = self._answer(
            by_receiver.applyInArrow(forward_requests, _MESSAGE_SCHEMA), hops_left - 1
        )
        return by_receiver.cogroup(responses.groupBy("receiver")).applyInArrow(
            relay_responses, _MESSAGE_SCHEMA
        )


def _pack_blocks(
    n_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for docs in arrays.slice_text_batches(batches, n_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
            writer.write_batch(docs)
        yield pa.record_batch(
            {
                "block_id": docs["doc_id"][:1],
                "doc_ids": arrays.as_list_array(
                    docs["doc_id"], np.array([0, docs.num_rows])
                ),
                "n_bytes": [docs.nbytes],
                "content": [sink.getvalue().to_pybytes()],
            }
        )


def _map_doc_blocks(
    compute: Callable[[Block], pa.RecordBatch],
    fan_out: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            (row,) = batch.slice(row_index, 1).to_pylist()
            docs = pa.ipc.open_stream(row.pop("content")).read_next_batch()
            yield compute(Block(docs, row, fan_out))


def _build_requests(
    key_counts: KeyCounts,
    sender: int,
    address: int,
    fan_out: int,
    hops: int,
    hops_left: int,
) -> pa.RecordBatch:
    """Build one request per next-hop receiver.

    Each hop shifts one base-``fan_out`` digit of the route into the sender's ``address``.
    """
    digits, order = _sort_by_next_digit(key_counts, fan_out)
    messages = []
    for start, end in pairwise(arrays.run_offsets(digits[order])):
        indices = order[start:end]
        key_deltas = np.diff(key_counts.keys[indices], prepend=np.uint64(0))
        remaining_routes = (
            key_counts.routes[indices] // fan_out % fan_out ** (hops_left - 1)
        )
        packed = _pack(
            [
                key_deltas,
                remaining_routes,
                *(counts[indices] for counts in key_counts.counts),
            ]
        )
        receiver = (address * fan_out + int(digits[indices[0]])) % fan_out**hops
        messages.append({"receiver": receiver, "sender": sender, "packed": packed})
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_ARROW_SCHEMA)


def _sort_by_next_digit(
    key_counts: KeyCounts, fan_out: int
) -> tuple[np.ndarray, np.ndarray]:
    digits = (key_counts.routes % fan_out).astype(np.uint16)
    return digits, np.argsort(digits, kind="stable")


def _merge_requests(asked: pa.Table) -> tuple[KeyCounts, np.ndarray]:
    """Merge all requests into one ``KeyCounts`` and return it with each request's item offsets."""
    key_deltas, routes, *counts = zip(
        *(_unpack(packed.as_py()) for packed in asked["packed"])
    )
    bounds = arrays.sizes_to_offsets(np.array([len(deltas) for deltas in key_deltas]))
    keys = np.concatenate([np.cumsum(deltas, out=deltas) for deltas in key_deltas])
    weights = [np.concatenate(metric).view(np.int64) for metric in counts]
    return KeyCounts.of(keys, weights, np.concatenate(routes)), bounds


def _respond_with_sums(asked: pa.Table) -> pa.Table:
    key_counts, bounds = _merge_requests(asked)
    return _build_responses(
        asked, bounds, [counts[key_counts.key_of_item] for counts in key_counts.counts]
    )


def _build_responses(
    asked: pa.Table, bounds: np.ndarray, totals: Sequence[np.ndarray]
) -> pa.Table:
    packed = [
        _pack([metric[start:end] for metric in totals])
        for start, end in pairwise(bounds)
    ]
    return pa.table([asked["sender"], asked["receiver"], packed], _MESSAGE_ARROW_SCHEMA)


def _parse_responses(
    key_counts: KeyCounts, responses: list[dict], fan_out: int
) -> np.ndarray:
    totals = np.zeros((len(key_counts.counts), len(key_counts.keys)), np.int64)
    if responses:
        in_request_order = sorted(responses, key=lambda response: response["sender"])
        order = _sort_by_next_digit(key_counts, fan_out)[1]
        totals[:, order] = np.hstack(
            [_unpack(response["packed"]) for response in in_request_order]
        )
    return totals.take(key_counts.key_of_item, axis=1)


def _pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize equal-length integer columns, split into byte planes for better compression."""
    widths = [max(1, (int(column.max()).bit_length() + 7) // 8) for column in columns]
    planes = (
        column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        for column, width in zip(columns, widths)
    )
    return bytes([len(widths), *widths]) + zstandard.compress(b"".join(planes), 1)


def _unpack(packed: bytes) -> list[np.ndarray]:
    widths = packed[1 : packed[0] + 1]
    content = zstandard.decompress(packed[packed[0] + 1 :])
    planes = iter(np.frombuffer(content, np.uint8).reshape(sum(widths), -1))
    columns = np.zeros((len(widths), len(content) // sum(widths), 8), np.uint8)
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            column[:, byte_index] = next(planes)
    return list(columns.view("<u8")[:, :, 0])
