"""Join corpus-wide n-gram counts back to the documents that contain the n-grams.

The counts grow with the corpus, so they can't be broadcast, and a join with one row per n-gram
would shuffle many times the corpus size. Instead:

1. Documents are hash-partitioned into blocks. Each block pre-aggregates its n-gram counts and emits
   one row of packed fingerprints and counts per bucket.
2. Each bucket sums the partial counts from all blocks and returns each row's totals in that row's
   key order.
3. Each block is cogrouped with its totals.

The numbers of blocks and buckets scale with the corpus, so each fits in one task. Skew is limited
because a block emits each n-gram once, however frequent, and duplicate rows are spread across all
blocks. Block contents don't depend on row order within a task, so retries produce the same blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.batches import (
    lengths_to_offsets,
    unique_with_inverse,
    to_python_list,
    run_starts,
    stable_argsort,
    to_valid_utf8,
)

# A task needs about forty times this much memory. Larger blocks reduce shuffle volume.
BLOCK_BYTES = 4 << 20


class BlockCounts(Protocol):
    """A block's distinct n-grams as 64-bit ``keys``, with their partial ``counts``."""

    keys: np.ndarray
    counts: np.ndarray

    def result(self, totals: np.ndarray) -> pa.Table:
        """Return the block's output, given the corpus-wide count of each key."""


class BlockPartitioner:
    """Hash-partitions one task's rows into blocks, keeping eight bytes of state per row.

    The first occurrence of a row is assigned by its hash. Duplicates are distributed round-robin,
    starting from a task-specific offset.
    """

    def __init__(self, blocks: int, task_no: int):
        self._blocks = blocks
        self._start = xxhash.xxh32_intdigest(b"%d" % task_no)
        self._seen = np.zeros(0, np.int64)

    def deal(self, hashes: np.ndarray) -> np.ndarray:
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        positions = np.searchsorted(self._seen, sorted_hashes)
        prior_counts = (
            np.searchsorted(self._seen, sorted_hashes, side="right") - positions
        )
        batch_ranks = np.arange(len(sorted_hashes)) - np.searchsorted(
            sorted_hashes, sorted_hashes
        )
        self._seen = np.insert(self._seen, positions, sorted_hashes)

        duplicate_ranks = np.empty_like(order)
        duplicate_ranks[order] = prior_counts + batch_ranks
        salts = np.where(duplicate_ranks > 0, self._start + duplicate_ranks, 0)
        return (hashes % self._blocks + salts) % self._blocks


def map_with_corpus_counts(
    documents: DataFrame,
    count_ngrams: Callable[[pa.Table, pa.Array], BlockCounts],
    schema: str,
    fingerprint_bytes: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each block's output from corpus-wide n-gram counts and return the combined rows.

    ``count_ngrams`` receives a block's non-text columns and its texts.

    Within a bucket, keys are identified by their low ``fingerprint_bytes`` bytes, and counts of
    colliding keys are summed. About one key in a billion collides with six bytes, and one in ten
    thousand with four.
    """
    total_bytes = documents.agg(
        F.sum(F.octet_length(to_valid_utf8()) + F.lit(64).cast("long"))
    ).first()[0]
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil((total_bytes or 0) / block_bytes))

    def assign_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        partitioner = BlockPartitioner(n_partitions, TaskContext.get().partitionId())
        for batch in batches:
            hashes, texts = batch.flatten()
            columns = [partitioner.deal(hashes.to_numpy()), _compress(texts)]
            yield pa.StructArray.from_arrays(columns, ["block", "text"])

    def compute_block_counts(block: pa.Table) -> BlockCounts:
        pa.default_memory_pool().release_unused()
        return count_ngrams(block.drop_columns("text"), _decompress(block["text"]))

    def assign_buckets(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(32)) * np.uint64(n_partitions) >> np.uint64(32)

    def emit_counts(block: pa.Table) -> pa.Table:
        block_counts = compute_block_counts(block)
        buckets = assign_buckets(block_counts.keys)
        order = stable_argsort(buckets)
        keys = block_counts.keys[order]
        buckets = buckets[order].view(np.int64)
        starts = run_starts(buckets)
        offsets = np.append(starts, len(keys))
        low_bytes = (
            keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :fingerprint_bytes]
        )
        return pa.table(
            {
                "bucket": buckets[starts],
                "asker": np.full(len(starts), block["block"][0].as_py()),
                "fingerprints": _to_binary_array(
                    low_bytes.ravel(), offsets * fingerprint_bytes
                ),
                "counts": _encode_varints(block_counts.counts[order], offsets),
            }
        )

    def sum_counts(partial_counts: pa.Table) -> pa.Table:
        data, offsets = _flatten_binary_array(partial_counts["fingerprints"])
        padded = np.zeros((len(data) // fingerprint_bytes, 8), np.uint8)
        padded[:, :fingerprint_bytes] = data.reshape(-1, fingerprint_bytes)
        key_ids = unique_with_inverse(padded.view("<u8").ravel())[1]
        totals = np.bincount(key_ids, _decode_varints(partial_counts["counts"])).astype(
            np.int64
        )
        encoded_totals = _encode_varints(totals[key_ids], offsets // fingerprint_bytes)
        return partial_counts.select(["bucket", "asker"]).append_column(
            "totals", encoded_totals
        )

    def apply_totals(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        block_counts = compute_block_counts(block)
        totals = np.empty(len(block_counts.keys), np.int64)
        order = stable_argsort(assign_buckets(block_counts.keys))
        totals[order] = _decode_varints(block_totals.sort_by("bucket")["totals"])
        return block_counts.result(totals)

    hash_and_text = F.struct(
        F.xxhash64(*documents.columns).alias("hash"), to_valid_utf8().alias("text")
    )
    block_and_text = F.arrow_udf(assign_blocks, "block long, text binary")(
        hash_and_text
    )
    # Both consumers of the blocks reuse the same shuffle.
    blocks = documents.withColumns(
        {name: block_and_text[name] for name in ("block", "text")}
    )
    blocks = blocks.groupBy("block")
    corpus_totals = (
        blocks.applyInArrow(
            emit_counts, "bucket long, asker long, fingerprints binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(sum_counts, "bucket long, asker long, totals binary")
    )
    return blocks.cogroup(corpus_totals.groupBy("asker")).applyInArrow(
        apply_totals, schema
    )


def _compress(texts: pa.Array) -> pa.Array:
    """Compress each text with zstd, which saves over 50% on prose vs. 25% for the shuffle codec."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        (compress(text.as_buffer()) for text in texts), pa.binary(), size=len(texts)
    )


def _decompress(compressed: pa.ChunkedArray) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(list(map(decompress, to_python_list(compressed))), pa.string())


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _flatten_binary_array(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    blobs = to_python_list(values)
    return np.frombuffer(b"".join(blobs), np.uint8), lengths_to_offsets(
        list(map(len, blobs))
    )


def _encode_varints(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode each row's counts as varints: seven data bits per byte plus a high continuation bit."""
    multibyte = np.flatnonzero(values >= 128)
    widths = np.ones(len(values), np.uint8)
    widths[multibyte] = 1 + np.searchsorted(
        1 << np.arange(7, 63, 7), values[multibyte], side="right"
    )
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[:-1]] = values.astype(np.uint8)
    for i in range(widths.max(initial=0)):
        has_more = widths[multibyte] > i + 1
        data[offsets[multibyte] + i] = (
            values[multibyte] >> 7 * i
        ) % 128 + 128 * has_more
        multibyte = multibyte[has_more]
    return _to_binary_array(data, offsets[row_offsets])


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    data = _flatten_binary_array(encoded)[0]
    last_byte_indices = np.flatnonzero(data < 128)
    widths = np.diff(last_byte_indices, prepend=-1)
    values = data[last_byte_indices].astype(np.int64)
    for i in range(1, widths.max(initial=0)):
        multibyte = np.flatnonzero(widths > i)
        values[multibyte] = (
            values[multibyte] * 128 + data[last_byte_indices[multibyte] - i] % 128
        )
    return values
