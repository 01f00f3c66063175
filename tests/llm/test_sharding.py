"""Tests for jump consistent hashing against the published algorithm, and for shard and slot invariants."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import to_multiset, create_documents_df
from tests.rows import create_df
from tilestats.llm import sharding


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(11)
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    seeds_df = create_df(spark, [(seed,) for seed in seeds], "seed BIGINT")
    shards_df = seeds_df.select(
        [sharding.jump_hash(F.col("seed"), n) for n in shard_counts]
    )
    assert shards_df.collect() == [
        tuple(plain.jump_hash(seed % 2**64, n) for n in shard_counts) for seed in seeds
    ]


def test_shards_are_balanced_and_adding_one_moves_minimal_rows(spark):
    shard_columns = [sharding.shard_for_key("id", n).alias(f"of_{n}") for n in (24, 25)]
    rows = spark.range(50_000).select(shard_columns).toArrow().to_pandas()
    moved = rows[rows.of_24 != rows.of_25]
    assert set(moved.of_25) == {24} and len(moved) == pytest.approx(2000, rel=0.1)
    assert list(rows.of_24.value_counts()) == pytest.approx([50_000 / 24] * 24, rel=0.1)


def test_slots_are_contiguous_sorted_by_key_and_independent_of_row_order(
    spark, many_tasks
):
    rows = (
        [(key, f"text {key}") for key in range(300)]
        + [(7, "copy")] * 150
        + [(None, None), (None, "x")]
    )
    sharded_df = sharding.assign_shards(create_documents_df(spark, rows), 5)
    for _, shard in (
        sharded_df.toArrow().to_pandas().sort_values("slot").groupby("shard")
    ):
        assert (
            list(shard.slot) == list(range(len(shard)))
            and shard.doc_id.fillna(-1).is_monotonic_increasing
        )
    assert to_multiset(row[:2] for row in sharded_df.collect()) == to_multiset(rows)
    assert to_multiset(sharded_df.collect()) == to_multiset(
        sharding.assign_shards(create_documents_df(spark, rows[::-1]), 5).collect()
    )


def test_files_have_contiguous_slots_and_hot_key_spans_multiple_files(
    spark, tmp_path, many_tasks
):
    skewed_df = spark.range(900).selectExpr(
        "IF(id < 400, NULL, id) AS doc_id", "id AS file"
    )
    manifest = (
        sharding.write_shards(skewed_df, str(tmp_path / "shards"), 3)
        .orderBy("shard", "first_slot")
        .collect()
    )
    next_slot, written_ids = [0] * 3, []
    for entry in manifest:
        content = pq.read_table(entry.file, partitioning=None).to_pydict()
        assert (
            f"/shard={entry.shard}/" in entry.file
            and entry.first_slot == next_slot[entry.shard]
            and entry.n_rows < 400
        )
        next_slot[entry.shard] += entry.n_rows
        assert content["slot"] == list(range(entry.first_slot, next_slot[entry.shard]))
        written_ids += content["file"]
    assert sorted(written_ids) == list(range(900))
    assert sharding.write_shards(
        skewed_df.where("false"), str(tmp_path / "none"), 3
    ).isEmpty()


def test_resharding_moves_only_rows_of_added_or_removed_shards(spark):
    df = spark.range(4000).toDF("doc_id")
    scale_up_moves, scale_down_moves = (
        sorted(sharding.find_reassigned_rows(df, *counts).collect())
        for counts in ((6, 8), (8, 6))
    )
    assert len(scale_up_moves) == pytest.approx(1000, rel=0.1) and {
        row.new_shard for row in scale_up_moves
    } == {6, 7}
    assert scale_down_moves == [
        (key, new_shard, old_shard) for key, old_shard, new_shard in scale_up_moves
    ]
