"""Compute exact token counts for texts of any length using overlapping chunks.

A tokenizer needs a few hundred bytes of memory per character and cannot parallelize a single text.
Very large texts are therefore split into overlapping chunks that are encoded independently. Tokens
near a chunk edge can be wrong, so adjacent chunks are spliced inside their overlap, at a boundary
that is provably stable:

- Both chunks start a tokenizer unit there, so no merge crosses it and the later chunk is aligned
  from that point on.
- Both encode the following units to the same tokens, so truncating the earlier chunk did not affect
  the boundary.
- Those units are further from both chunk edges than the length of any special token.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.llm import arrays
from loamline.llm.corpus import semi_join_by_id, store, select_texts
from loamline.llm.encoders import ENCODERS_BY_SUFFIX, Encoder, Encoding

BOUNDARY_MARGIN_CHARS = 64
BOUNDARY_CONTEXT_UNITS = 2
CHUNK_GROWTH_FACTOR = 4

_COUNTS_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint"
_CHUNKS_SCHEMA = "doc_id bigint, n_bytes bigint, chunk_no bigint, text string"

# ``head`` and ``tail`` map each candidate boundary to the number of the chunk's tokens that
# splicing there would discard.
_ENCODED_SCHEMA = f"{_COUNTS_SCHEMA}, chunk_no bigint, head map<string, bigint>, tail map<string, bigint>"
_BOUNDARIES_TYPE = pa.map_(pa.string(), pa.int64())


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 65_536,
    overlap_chars: int = 256,
) -> DataFrame:
    """Count the tokens in each text, excluding BOS and EOS tokens.

    ``tokenizer_file`` is a ``.json`` or ``.model`` file on the driver. If any overlap in a text has
    no stable boundary, the text is retried with wider overlaps, if necessary until it fits in one
    chunk, so the count always matches that of tokenizing the whole text.

    Returns one row per document with ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``n_chunks``. Null and empty texts have zero bytes and zero tokens. If an overlap has several
    stable boundaries, the first is used. See the package docstring for the handling of null and
    duplicate IDs, extra columns and empty tables.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("a chunk must hold two overlaps")
    load = _distribute_encoder(docs.sparkSession, tokenizer_file)
    pending, results = select_texts(docs), []
    while True:
        fits_in_chunk = F.length("text") <= chunk_chars
        unchunked_counts = pending.filter(fits_in_chunk).mapInArrow(
            partial(_count_unchunked, load), _COUNTS_SCHEMA
        )
        chunked_counts = store(
            _count_in_chunks(
                pending.filter(~fits_in_chunk), load, chunk_chars, overlap_chars
            )
        )
        results.append(unchunked_counts.selectExpr("*", "1L AS n_chunks"))
        results.append(chunked_counts.filter("aligned").drop("aligned"))
        unaligned = chunked_counts.filter("NOT aligned")
        if unaligned.isEmpty():
            return reduce(DataFrame.unionByName, results)
        pending = store(semi_join_by_id(pending.filter(~fits_in_chunk), unaligned))
        overlap_chars *= CHUNK_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, CHUNK_GROWTH_FACTOR * overlap_chars)


def _distribute_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that loads the encoder inside a task.

    Broadcasting is safe because the vocabulary does not grow with the corpus.
    """
    path = Path(tokenizer_file)
    if path.suffix not in ENCODERS_BY_SUFFIX:
        raise ValueError(f"{path} is no {' or '.join(ENCODERS_BY_SUFFIX)} file")
    encoder_factory = ENCODERS_BY_SUFFIX[path.suffix]
    broadcast_model = spark.sparkContext.broadcast(path.read_bytes())
    return lambda: encoder_factory(broadcast_model.value)


def _count_in_chunks(
    docs: DataFrame, load: Callable[[], Encoder], chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Count each text's tokens by chunk; ``aligned`` is true if every overlap could be spliced."""
    stride = chunk_chars - overlap_chars
    chunks = store(
        docs.mapInArrow(
            partial(_split_into_chunks, stride, overlap_chars), _CHUNKS_SCHEMA
        )
        .repartition("doc_id", "chunk_no")
        .mapInArrow(
            partial(_encode_chunks, load, stride, overlap_chars), _ENCODED_SCHEMA
        )
    )
    previous_tails = chunks.selectExpr("doc_id", "chunk_no + 1 AS chunk_no", "tail")
    splice = F.get(F.array_intersect(F.map_keys("tail"), F.map_keys("head")), 0)
    n_discarded = F.expr("if(chunk_no = 0, 0, tail[splice] + head[splice])")
    return (
        chunks.drop("tail")
        .join(previous_tails, ["doc_id", "chunk_no"], "left")
        .withColumn("splice", splice)
        .groupBy("doc_id", "n_bytes")
        .agg(
            F.sum(F.col("n_tokens") - n_discarded).alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            F.every(n_discarded.isNotNull()).alias("aligned"),
        )
    )


def _count_unchunked(
    load: Callable[[], Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for docs in arrays.slice_text_batches(batches):
        encoder = encoder or load()
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
                "n_tokens": encoder.count(docs["text"]),
            }
        )


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in arrays.slice_text_batches(batches):
        byte_lengths = pc.binary_length(docs["text"]).to_pylist()
        chunks = [
            {
                "doc_id": doc["doc_id"],
                "n_bytes": n_bytes,
                "chunk_no": start // stride,
                "text": doc["text"][start : start + stride + overlap],
            }
            for doc, n_bytes in zip(docs.to_pylist(), byte_lengths)
            for start in range(0, len(doc["text"]) - overlap, stride)
        ]
        yield pa.RecordBatch.from_pylist(chunks)


def _encode_chunks(
    load: Callable[[], Encoder],
    stride: int,
    overlap: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunks in arrays.slice_text_batches(batches):
        encoder = encoder or load()
        counts, heads, tails = [], [], []
        for encoding in map(encoder.encode, chunks["text"].to_pylist()):
            counts.append(len(encoding.ids))
            heads.append(_find_boundaries(encoding, 0, overlap))
            tail_boundaries = _find_boundaries(encoding, stride, stride + overlap)
            tails.append(
                [
                    (key, len(encoding.ids) - n_before)
                    for key, n_before in tail_boundaries
                ]
            )
        yield pa.record_batch(
            {
                "doc_id": chunks["doc_id"],
                "n_bytes": chunks["n_bytes"],
                "n_tokens": counts,
                "chunk_no": chunks["chunk_no"],
                "head": pa.array(heads, _BOUNDARIES_TYPE),
                "tail": pa.array(tails, _BOUNDARIES_TYPE),
            }
        )


def _find_boundaries(encoding: Encoding, start: int, end: int) -> list[tuple[str, int]]:
    """Return (key, preceding token count) for each candidate boundary from ``start`` to ``end``.

    The key combines the boundary's offset in the overlap with the token IDs of the following units.
    """
    starts, ends = encoding.offsets.T
    clears_margins = (starts >= start + BOUNDARY_MARGIN_CHARS) & (
        starts <= end - BOUNDARY_MARGIN_CHARS
    )
    is_char_start = (starts > np.roll(starts, 1)) & (starts >= np.roll(ends, 1))
    unit_starts = np.flatnonzero(
        encoding.opens_unit & is_char_start & clears_margins
    ).tolist()
    return [
        (
            f"{starts[first] - start}-{starts[stop] - start}:{encoding.ids[first:stop]}",
            first,
        )
        for first, stop in zip(unit_starts, unit_starts[BOUNDARY_CONTEXT_UNITS:])
    ]
