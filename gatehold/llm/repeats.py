"""Exact substring deduplication across a corpus, using one suffix array per shard.

A *window* is a substring of ``min_length`` bytes. Its *anchor* (minimizer) is the minimum hash of its substrings
of a fixed shorter length, so equal windows have equal anchors. A *segment* is a run of consecutive windows that
share an anchor. Sharding segments by anchor therefore puts all occurrences of a window in the same suffix array.

Segments are counted by hash before any text is shuffled. An anchor that occurs once cannot be part of a
repeat, and identical segments are deduplicated before suffix sorting. A skewed anchor, with too many distinct
segments for one shard, is split recursively using longer anchors until each part fits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.llm.arrays import (
    slice_by_bytes,
    expand_counts,
    flatten_binary,
    hash_byte_strings,
    hash_pairs,
    run_starts,
    sliding_uint64,
)
from gatehold.llm.documents import (
    join_results,
    document_key,
    text_bytes,
    unique_column_name,
)
from gatehold.llm.suffix_array import permuted_lcp_array, suffix_array
from gatehold.llm.tables import shard_count, stage, stage_with_metrics

_SEGMENTS_SCHEMA = (
    "key binary, start long, length long, anchor long, digest long, periodic boolean"
)
_SEGMENT_ID = ["anchor", "digest"]

_WORD_BYTES = 8
# Hash this many bytes at a time, so that the working arrays fit in the CPU cache.
_BLOCK_BYTES = 1 << 15
_BATCH_BYTES = 1 << 21
_SHARDS_PER_TASK = 64
# Each split of skewed anchors reduces the possible anchor positions within a window by this factor.
_NARROWING_FACTOR = 16


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding aggregates over ``width`` positions to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        values = combine(values[:-shift], values[shift:])
        width = width + shift
    return values


def _compute_anchors(
    data: np.ndarray, window_size: int, anchor_length: int
) -> np.ndarray:
    """Return the anchor of every complete window in ``data``."""
    anchors = np.empty(max(len(data) - window_size + 1, 0), np.uint64)
    for start in range(0, len(anchors), _BLOCK_BYTES):
        block = data[start : start + _BLOCK_BYTES + window_size - 1]
        hashes = _sliding_reduce(
            sliding_uint64(block)[:-_WORD_BYTES].copy(),
            _WORD_BYTES,
            anchor_length,
            hash_pairs,
        )
        anchors[start : start + _BLOCK_BYTES] = _sliding_reduce(
            hashes, 1, window_size - anchor_length + 1, np.minimum
        )
    return anchors


def _split_into_segments(
    texts: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Split texts into segments shorter than two windows and return their positions, anchors and content hashes.

    Every window in a segment contains the ``anchor_length``-byte prefix of the last window. Two of its windows can
    only be equal if that prefix occurs again later, in which case the segment is flagged as ``periodic``.
    """
    max_windows = window_size - anchor_length + 1

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["bytes"], _BATCH_BYTES):
                data, offsets = flatten_binary(batch["bytes"][chunk])
                anchors = _compute_anchors(data, window_size, anchor_length)
                run_offsets = np.union1d(
                    run_starts(anchors), offsets[offsets < len(anchors)]
                )
                text_idx = offsets.searchsorted(run_offsets, "right") - 1
                run_ends = np.minimum(
                    np.append(run_offsets[1:], len(anchors)),
                    offsets[text_idx + 1] - window_size + 1,
                )
                run_idx, idx_in_run = expand_counts(
                    np.maximum(-((run_offsets - run_ends) // max_windows), 0)
                )
                starts = run_offsets[run_idx] + idx_in_run * max_windows
                ends = (
                    np.minimum(starts + max_windows, run_ends[run_idx])
                    + window_size
                    - 1
                )
                buffer = data.tobytes()
                segments = [
                    buffer[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                periodic = [
                    segment.find(
                        segment[-window_size:][:anchor_length], 1 - window_size
                    )
                    >= 0
                    for segment in segments
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk].take(text_idx[run_idx]),
                        "start": starts - offsets[text_idx[run_idx]],
                        "length": ends - starts,
                        "anchor": anchors[starts].view(np.int64),
                        "digest": hash_byte_strings(segments).view(np.int64),
                        "periodic": np.array(periodic, bool),
                    }
                )

    return texts.mapInArrow(segment_batches, _SEGMENTS_SCHEMA)


def find_repeats_in_shard(
    segments: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of windows that occur more than once in a shard."""
    data, offsets = flatten_binary(segments)
    suffixes = suffix_array(data)
    # Suffixes that start with the same window are adjacent. Ignore windows that cross a segment boundary.
    group_ids = np.cumsum(permuted_lcp_array(data, suffixes)[suffixes] < window_size)
    in_bounds = (
        np.arange(len(data)) + window_size <= np.repeat(offsets[1:], np.diff(offsets))
    )[suffixes]
    suffixes = suffixes[in_bounds]
    group_ids = group_ids[in_bounds]
    repeat_mask = np.zeros(len(data) + 1, np.int8)
    repeat_mask[suffixes[np.bincount(group_ids)[group_ids] > 1]] = 1
    starts, ends = np.flatnonzero(np.diff(repeat_mask, prepend=0)).reshape(-1, 2).T
    segment_idx = offsets.searchsorted(starts, "right") - 1
    return (
        segment_idx,
        starts - offsets[segment_idx],
        ends - offsets[segment_idx] + window_size - 1,
    )


def _find_segment_repeats(
    segments: DataFrame, n_shards: int, window_size: int
) -> DataFrame:
    """Find repeated byte ranges (``low``, ``high``) in distinct segments, using one suffix array per shard."""

    def search_shard(shard: pa.Table) -> pa.Table:
        segment_idx, low, high = find_repeats_in_shard(
            shard["bytes"].combine_chunks(), window_size
        )
        return pa.table(
            {
                **{name: shard[name].take(segment_idx) for name in _SEGMENT_ID},
                "low": low,
                "high": high,
            }
        )

    shards = segments.select(
        *_SEGMENT_ID,
        "bytes",
        F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard"),
    )
    # Suffix sorting is expensive per input byte, so set the partition count explicitly instead of relying on AQE.
    shards = shards.repartition(
        shard_count(segments.sparkSession, n_shards, _SHARDS_PER_TASK), "shard"
    )
    return shards.groupBy("shard").applyInArrow(
        search_shard, "anchor long, digest long, low long, high long"
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, anchor_length: int, shard_bytes: int
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) exactly covering the repeated windows in texts (``key``, ``bytes``)."""
    segments = stage(
        _split_into_segments(texts, window_size, anchor_length), "segments"
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(*named(n="sum(if(periodic, 2, 1))"))
        .filter("n > 1")
        .select("anchor")
    )
    segments = stage(
        segments.join(stage(repeated_anchors, "anchors"), "anchor", "left_semi"),
        "shared-segments",
    )
    aggregations = named(
        copies="count(*)", length="max(length)", example="min(struct(key, start))"
    )
    distinct_segments = stage(
        segments.groupBy(*_SEGMENT_ID).agg(*aggregations), "distinct-segments"
    )
    repeats = distinct_segments.filter("copies > 1").selectExpr(
        *_SEGMENT_ID, "0L AS low", "length AS high"
    )

    # Duplicate segments are already marked in full, but may contain the other occurrence of a unique segment's window.
    unresolved_anchors, metrics = stage_with_metrics(
        distinct_segments.groupBy("anchor")
        .agg(*named(n_bytes="sum(length)", fewest="min(copies)"))
        .filter("fewest = 1")
        .withColumn(
            "crowded",
            (F.col("n_bytes") > shard_bytes) & F.lit(anchor_length < window_size),
        ),
        "undecided-anchors",
        to_sort="sum(if(crowded, 0, n_bytes))",
        n_crowded="count_if(crowded)",
    )
    if metrics["to_sort"] or metrics["n_crowded"]:
        candidates = distinct_segments.join(unresolved_anchors, "anchor").select(
            *_SEGMENT_ID, "crowded", "length", "example.*"
        )
        content_expr = "substring(bytes, int(start) + 1, int(length)) AS bytes"
        segment_contents = stage(
            candidates.join(texts, "key")
            .selectExpr(*_SEGMENT_ID, "crowded", content_expr)
            .distinct(),
            "fetched",
        )
        n_shards = shard_count(texts.sparkSession, metrics["to_sort"], shard_bytes)
        repeats = repeats.union(
            _find_segment_repeats(
                segment_contents.filter("NOT crowded"), n_shards, window_size
            )
        )
    if metrics["n_crowded"]:
        skewed_segments = segment_contents.filter("crowded").withColumn(
            "key", F.unhex(F.format_string("%016x%016x", *_SEGMENT_ID))
        )
        next_anchor_length = (
            window_size - (window_size - anchor_length) // _NARROWING_FACTOR
        )
        segment_spans = _find_repeated_spans(
            skewed_segments.select("key", "bytes"),
            window_size,
            next_anchor_length,
            shard_bytes,
        )
        repeats = repeats.union(
            segment_spans.join(skewed_segments, "key").select(
                *_SEGMENT_ID, "start", "end"
            )
        )
    return segments.join(repeats, _SEGMENT_ID).selectExpr(
        "key", "start + low AS start", "start + high AS end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge the overlapping and adjacent spans of each ``key`` into a sorted ``spans`` array."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(window_spec)).groupBy(
        "key", "run"
    )
    merged = runs.agg(*named(span="struct(min(start) AS start, max(end) AS end)"))
    return merged.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _content_outside_spans(spans: Column, as_text: bool) -> Column:
    """Return a document's content with ``spans`` removed. With ``as_text``, drop characters split by a span boundary."""

    @F.arrow_udf("string" if as_text else "binary")
    def remove_spans(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        rows = []
        for text, text_spans in zip(texts.to_pylist(), all_spans.to_pylist()):
            boundaries = [
                0,
                *(
                    offset
                    for span in text_spans
                    for offset in (span["start"], span["end"])
                ),
                len(text),
            ]
            parts = (
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            rows.append(
                "".join(part.decode(errors="ignore") for part in parts)
                if as_text
                else b"".join(parts)
            )
        return pa.array(rows, pa.string() if as_text else pa.binary())

    has_spans = F.size(spans) > 0
    # Most texts have no spans, so keep them in the JVM instead of serialising them to Python.
    cleaned = remove_spans(F.when(has_spans, text_bytes()).otherwise(F.lit(b"")), spans)
    return F.when(has_spans, cleaned).otherwise(
        F.col("text") if as_text else text_bytes()
    )


def _with_spans(
    docs: DataFrame, spans_col: str, min_length: int, shard_bytes: int
) -> DataFrame:
    if min_length < _WORD_BYTES:
        raise ValueError(f"min_length must be at least {_WORD_BYTES}")
    texts = docs.select(document_key("text").alias("key"), text_bytes().alias("bytes"))
    spans = _find_repeated_spans(
        texts, min_length, max(min_length * 2 // 5, _WORD_BYTES), shard_bytes
    )
    annotated = join_results(
        docs,
        document_key("text"),
        stage(_merge_spans(spans), "spans").withColumnRenamed("spans", spans_col),
    )
    return annotated.withColumn(
        spans_col,
        F.coalesce(spans_col, F.array().cast(annotated.schema[spans_col].dataType)),
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including the first, both within and across documents. Matches are computed on
    the original input and never cross document boundaries. Adds ``spans`` (``start`` and ``end`` of each maximal
    removed range of UTF-8 bytes), ``kept_bytes`` and ``clean_text``, replacing existing columns with those names.
    A task sorts about ``shard_bytes`` at a time and needs roughly 70 times that much memory. Segments with the
    same anchor and hash (about 120 bits) are assumed to be identical.

    Null, empty and short texts have no spans and are unchanged; long texts are searched in full. Ids may be null
    or non-unique. Duplicate rows count as repeats, so each has its text removed. Empty input produces empty output.
    """
    return _with_spans(docs, "spans", min_length, shard_bytes).withColumns(
        {
            "kept_bytes": _content_outside_spans(F.col("spans"), as_text=False),
            "clean_text": _content_outside_spans(F.col("spans"), as_text=True),
        }
    )


def without_repeats(
    docs: DataFrame, min_length: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Clean ``text`` as in ``remove_repeats`` and drop documents whose text is removed entirely."""
    spans_col = unique_column_name(docs, "_spans")
    first_span = F.get(spans_col, 0)
    is_fully_removed = F.coalesce(
        first_span["end"] - first_span["start"] == F.octet_length("text"), F.lit(False)
    )
    annotated = _with_spans(docs, spans_col, min_length, shard_bytes).filter(
        ~is_fully_removed
    )
    return annotated.withColumn(
        "text", _content_outside_spans(F.col(spans_col), as_text=True)
    ).drop(spans_col)
