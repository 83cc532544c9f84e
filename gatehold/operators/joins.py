"""Helpers for joining a large table to a derived table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.operators.lineage import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.gatehold.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Spark's bitmaps have a fixed size. Capping their number limits the filter to 16 MB in total.
_BITMAP_BITS = 32_768
_MAX_BITMAPS = 4096
_BITS_PER_KEY = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the small side of a join and add a broadcast hint if its measured size is within the limit.

    Spark estimates an aggregate's size from its input, so it would otherwise shuffle the large side before
    finding that a broadcast was possible. Above the limit, the DataFrame is returned without a hint. This gives
    a shuffle join of two plain inputs, the plan shape that AQE needs to split skewed partitions.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    df, metrics = checkpoint_with_metrics(
        df, n_bytes="sum(octet_length(to_json(struct(*))))"
    )
    return F.broadcast(df) if (metrics["n_bytes"] or 0) <= limit_bytes else df


def mark_possible_matches(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` flagging rows whose join keys may occur in ``other_df``, with no false negatives.

    The keys of ``other_df`` are hashed into bounded-size bitmaps (a single-hash Bloom filter), so ``df`` needs no
    shuffle regardless of key count. The false positive rate is low, but rises beyond tens of millions of keys.
    """
    n_bits = (
        min(other_df.count() * _BITS_PER_KEY // _BITMAP_BITS + 1, _MAX_BITMAPS)
        * _BITMAP_BITS
    )
    # Cast the keys because equal values only produce the same hash if their types match.
    slot = (
        F.pmod(
            F.xxhash64(
                *(F.col(key).cast(df.schema[key].dataType) for key in join_keys)
            ),
            F.lit(n_bits),
        )
        + 1
    )
    position_cols = {
        "_bucket": F.bitmap_bucket_number(slot),
        "_bit": F.bitmap_bit_position(slot),
    }
    buckets = (
        other_df.withColumns(position_cols).repartition("_bucket").groupBy("_bucket")
    )
    bitmaps = broadcast_if_small(
        buckets.agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    )
    byte_expr = "int(conv(hex(substr(_bitmap, int(_bit DIV 8) + 1, 1)), 16, 10))"
    joined_df = df.withColumns(position_cols).join(bitmaps, "_bucket", "left")
    return joined_df.withColumn(
        output_col, F.expr(f"getbit({byte_expr}, int(_bit % 8)) <=> 1")
    ).drop(*position_cols, "_bitmap")
