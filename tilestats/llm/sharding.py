"""Jump consistent hashing (Lamping and Veach, 2014) as native column expressions.

Each key seeds a pseudorandom sequence of jumps to higher shard IDs and is assigned to the last one below the shard
count. No hash ring or lookup table is needed, and keys are distributed uniformly. Adding a shard reassigns a
proportional fraction of keys to it without moving any keys between existing shards.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.operators.ordering import with_position
from tilestats.workspace import scratch

# The multiplier of the 64-bit linear congruential generator in the published algorithm.
MULTIPLIER = 2862933555777941757

# A key jumps about ln(num_shards) times; the probability of this many jumps is below 1e-50 for any 32-bit shard count.
_MAX_JUMPS = 128
_LOW_32_MASK = (1 << 32) - 1


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * MULTIPLIER + 1`` modulo 2**64, using 32-bit halves to avoid Spark's overflow errors."""
    factor_high = (MULTIPLIER >> 32) + 1
    factor_low = (MULTIPLIER & _LOW_32_MASK) - (1 << 32)
    high = F.shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_MASK)
    lower = low * factor_low + 1
    upper = (
        F.shiftright(lower, 32)
        + (high * factor_low).bitwiseAND(_LOW_32_MASK)
        + (low * factor_high).bitwiseAND(_LOW_32_MASK)
    )
    return F.shiftleft(upper, 32).bitwiseOR(lower.bitwiseAND(_LOW_32_MASK))


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a non-null 64-bit ``seed`` to a shard ID from 0 to ``num_shards - 1``."""
    if not 1 <= num_shards < 1 << 31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    def jump(acc: Column, _: Column) -> Column:
        state = _next_lcg_state(acc["state"])
        jump_factor = F.lit(float(1 << 31)) / (F.shiftrightunsigned(state, 33) + 1)
        next_shard = F.floor((acc["following"] + 1) * jump_factor)
        next_acc = F.struct(
            state.alias("state"),
            acc["following"].alias("shard"),
            next_shard.alias("following"),
        )
        return F.when(acc["following"] < num_shards, next_acc).otherwise(acc)

    def get_shard(acc: Column) -> Column:
        return F.when(acc["following"] >= num_shards, acc["shard"]).otherwise(
            F.raise_error("A key did not settle")
        )

    zero = F.lit(0).cast("long")
    initial = F.struct(
        seed.cast("long").alias("state"), zero.alias("shard"), zero.alias("following")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS))),
        initial,
        jump,
        get_shard,
    ).cast("int")


def shard_for_key(key: str | Column, num_shards: int) -> Column:
    """Return the shard for a key of any primitive type, hashed as a string so that type widening has no effect."""
    return jump_hash(
        F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string")),
        num_shards,
    )


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based row number within the shard ordered by ``key``.

    The shard depends only on the key and the shard count, so identical texts with different keys may land in different
    shards. Null is a valid key and sorts first. Rows with duplicate keys share a shard and get consecutive slots,
    ordered by content hash. Slots are computed over sorted ranges, so no shard or key has to fit in a single task.
    Empty input gives empty output.
    """
    row_col = f"row_{uuid.uuid4().hex}"
    packed_df = df.select(F.struct("*").alias(row_col)).select(
        F.col(row_col).alias("content"),
        shard_for_key(F.col(row_col)[key], num_shards).alias("shard"),
        F.col(row_col)[key].alias("key"),
        F.xxhash64(F.col(row_col).cast("string")).alias("digest"),
        F.monotonically_increasing_id().alias("copy"),
    )
    with scratch(df.sparkSession) as store:
        numbered_df = with_position(
            store(packed_df), ["shard"], ["key", "digest", "copy"]
        )
    output_row = (
        F.col("content")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - 1)
    )
    return numbered_df.select(output_row.alias(row_col)).select(f"{row_col}.*")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Write the output of :func:`assign_shards` as Parquet partitioned by ``shard``, and return the manifest.

    Each file contains consecutive slots in order, and large shards are written by multiple tasks. The manifest has one
    row per ``file`` with its ``shard``, ``first_slot`` and ``n_rows``. Empty shards produce no files or manifest rows.
    Fails if ``path`` already exists.
    """
    sharded_df = assign_shards(df, num_shards, key)
    sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")
    output_df = (
        df.sparkSession.read.schema("slot long, shard int")
        .parquet(path)
        .withColumn("file", F.input_file_name())
    )
    return output_df.groupBy("file", "shard").agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("n_rows")
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their ``shard`` and ``new_shard``.

    Adding shards moves about ``1 - num_shards / new_num_shards`` of the rows, all into the new shards. Removing the
    last shards moves only their rows. Keys are handled as in :func:`assign_shards`, and no shuffle is required.
    """
    assigned_df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return assigned_df.filter("shard <> new_shard")
