"""Hashed word shingles, with a lossless prefilter for documents that cannot have a near-duplicate.

To reach similarity ``t``, at least a fraction ``t`` of a document's shingles must occur elsewhere. Most documents
fall below that bound, and the prefilter finds them with one lookup per shingle. Shingles are shuffled in packed
blocks, one per batch and shard, since one row per shingle would be several times the size of the texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    flatten_binary,
    hash_byte_strings,
    hash_ngrams,
    run_starts,
    sorted_distinct,
)
from gatehold.llm.documents import document_key, text_bytes
from gatehold.llm.tables import shard_count, stage
from gatehold.operators.joins import broadcast_if_small

SHARD_BYTES = 16 << 20

_BATCH_BYTES = 4 << 20
_FIELD_DTYPES = {
    "tokens": np.uint32,
    "owners": np.int64,
    "weights": np.int32,
    "sums": np.int64,
}
# Sentinel token for entries that are always forwarded, even if no other entry has the same token.
_CARRIED = 0


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of ASCII-lowercased ``width``-word shingles. A shorter text is one shingle."""
    words = hash_byte_strings(text.lower().split())
    return sorted_distinct(hash_ngrams(words, min(width, len(words))))


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = values.argsort()
    sorted_values = values[order]
    equals_previous = sorted_values[1:] == sorted_values[:-1]
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[1:][equals_previous]] = is_duplicate[
        order[:-1][equals_previous]
    ] = True
    return is_duplicate


def _sum_by_owner(
    owners: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = owners.argsort()
    group_starts = run_starts(owners[order])
    return owners[order[group_starts]], np.add.reduceat(
        weights[order], group_starts, dtype=np.int64
    )


def _partition_by_hash(
    hashes: np.ndarray, n_shards: int, **fields: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition entries into shards, returning one row per shard with a packed array for each field."""
    shards = (hashes % n_shards).astype(np.min_scalar_type(n_shards))
    order = shards.argsort(kind="stable")
    shard_starts = run_starts(shards[order])
    columns = {"shard": shards[order[shard_starts]].astype(np.int32)}
    for name, values in fields.items():
        columns[name] = to_binary_array(
            values.astype(_FIELD_DTYPES[name], copy=False)[order],
            np.append(shard_starts, len(order)),
        )
    return pa.record_batch(columns)


def _read_shard_fields(
    batches: Iterator[pa.RecordBatch], *names: str
) -> Iterator[np.ndarray]:
    """Yield each named field as one array over all entries in a shard, concatenating fields lazily."""
    batches = list(batches)
    for name in names:
        parts = [flatten_binary(batch[name])[0] for batch in batches]
        yield np.concatenate([np.empty(0, np.uint8), *parts]).view(_FIELD_DTYPES[name])


def _prefilter_candidates(
    texts: DataFrame, width: int, threshold_percent: int, shard_bytes: int
) -> DataFrame:
    """Return each ``owner`` (text hash) that shares at least ``threshold_percent`` of its shingles with other rows.

    An owner's margin is its shared shingle count minus the required count. Shingles shared within a batch are
    counted map-side and emitted only once, so a frequent shingle cannot skew its shard. Tokens are truncated
    hashes, so collisions can add a few false positives but never false negatives.
    """
    n_shards = shard_count(
        texts.sparkSession, texts.agg(F.sum(F.length("text"))).first()[0], shard_bytes
    )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _BATCH_BYTES):
                shingle_sets = [
                    shingle_set(text, width)
                    for text in batch["text"][chunk].to_pylist()
                ]
                owner_ids = batch["owner"][chunk].to_numpy()
                sizes = np.array([len(shingles) for shingles in shingle_sets])
                tokens = np.concatenate(shingle_sets)
                row_idx = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)
                is_shared = _duplicate_mask(tokens)
                margins = (
                    np.bincount(row_idx[is_shared], minlength=len(shingle_sets))
                    + (-threshold_percent * sizes) // 100
                )
                owners, margins = _sum_by_owner(owner_ids, margins)
                yield _partition_by_hash(
                    owners,
                    n_shards,
                    tokens=np.full(len(owners), _CARRIED),
                    owners=owners,
                    weights=margins,
                )
                shared_tokens = sorted_distinct(tokens[is_shared])
                tokens = np.concatenate([tokens[~is_shared], shared_tokens])
                owners = np.pad(owner_ids[row_idx[~is_shared]], (0, len(shared_tokens)))
                weights = np.arange(len(tokens)) < len(tokens) - len(shared_tokens)
                yield _partition_by_hash(
                    tokens >> np.uint64(32),
                    n_shards,
                    tokens=tokens,
                    owners=owners,
                    weights=weights,
                )

    def count_shared_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fields = _read_shard_fields(batches, "tokens", "owners", "weights")
        tokens = next(fields)
        should_count = _duplicate_mask(tokens) | (tokens == _CARRIED)
        owners, sums = _sum_by_owner(*(field[should_count] for field in fields))
        yield _partition_by_hash(owners, n_shards, owners=owners, sums=sums)

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        owners, margins = _sum_by_owner(*_read_shard_fields(batches, "owners", "sums"))
        yield pa.record_batch({"owner": owners[margins >= 0]})

    return (
        texts.select("owner", "text")
        .mapInArrow(
            emit_shingles, "shard int, tokens binary, owners binary, weights binary"
        )
        .repartitionById(n_shards, "shard")
        .mapInArrow(count_shared_shingles, "shard int, owners binary, sums binary")
        .repartitionById(n_shards, "shard")
        .mapInArrow(select_candidates, "owner long")
    )


def shingle_documents(
    docs: DataFrame, width: int, threshold_percent: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return a staged table with each row's ``key``, ``doc_id`` and ``n_shingles``.

    Rows that pass the prefilter at ``threshold_percent`` also have their ``shingles`` and a hash of them, ``set_id``.
    Each prefilter task holds the shingles of about ``shard_bytes`` of text.
    """
    if width < 1 or not 0 < threshold_percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = docs.select(
        document_key("text").alias("key"),
        F.col("doc_id").cast("long"),
        text_bytes().alias("text"),
    )
    texts = texts.withColumn("owner", F.xxhash64("text"))
    candidates = broadcast_if_small(
        stage(
            _prefilter_candidates(texts, width, threshold_percent, shard_bytes),
            "screened",
        ).withColumn("passed", F.lit(True))
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _BATCH_BYTES):
                shingle_sets = [
                    shingle_set(text, width).view(np.int64)
                    for text in batch["text"][chunk].to_pylist()
                ]
                sizes = np.array([len(shingles) for shingles in shingle_sets])
                is_excluded = batch["passed"][chunk].is_null().to_numpy(
                    zero_copy_only=False
                ) | (sizes == 0)
                candidate_sets = [
                    None if skip else shingles
                    for shingles, skip in zip(shingle_sets, is_excluded)
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk],
                        "doc_id": batch["doc_id"][chunk],
                        "n_shingles": sizes,
                        "set_id": pa.array(
                            hash_byte_strings(shingle_sets).view(np.int64),
                            mask=is_excluded,
                        ),
                        "shingles": pa.array(candidate_sets, pa.list_(pa.int64())),
                    }
                )

    schema = (
        "key binary, doc_id long, n_shingles long, set_id long, shingles array<long>"
    )
    return stage(
        texts.join(candidates, "owner", "left").mapInArrow(shingle_batches, schema),
        "shingles",
    )
