"""Compute corpus-wide aggregates per key and return them to each block through a request/response shuffle.

Exploding a corpus into a row per word or n-gram, counting, and joining the counts back would shuffle many times its
size. Instead, each block hash-partitions its distinct keys into buckets and sends them as packed arrays. Each bucket
aggregates the values by key and returns one result per key, in request order.

Senders are grouped into *teams* of about ``TEAM_SIZE``, each with its own buckets. In a stage with multiple teams, the
buckets act as *relays* in a tree aggregation: they pre-aggregate by key, send requests to the next stage as blocks do,
and route the responses back. This bounds how often a hot key reaches any one task, and keeps the arrays large however
many buckets the corpus needs. With full blocks, one team covers 50 GB of text and one relay level covers 800 TB.

Relays store their requests until the responses arrive. To bound disk usage, keys are processed in *waves*, each
covering a range of the hash space, and only the responses are retained after a wave.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tilestats.llm.arrays import (
    run_start_mask,
    mix,
    offsets_to_segment_ids,
    sort_with_order,
)
from tilestats.llm.blocks import Blocks, arrow_schema, as_table, grouped
from tilestats.llm.texts import binary_array, text_bytes
from tilestats.workspace import Store, scratch, task_count

KEYS_PER_BUCKET = 1 << 20
TEAM_SIZE = 1 << 14
NUM_WAVES = 3
RESPONSE_SCHEMA = "bucket long, block long, answer binary"
COMPRESSION_OPTIONS = {"compression": "zstd"}

_KEY_BYTES = 12

Arrays = dict[str, np.ndarray]


class MessageSpec(NamedTuple):
    """The request format, aggregations and response type for 64-bit keys. Types are NumPy dtype strings.

    Each key is sent with its ``fields``. ``expand`` maps those and the sender's ``block`` to the values that ``totals``
    reduces per key. ``scatter`` hashes keys that are not already uniformly distributed. With a ``key_type`` of ``u4``,
    keys with the same final bucket and lower 32 bits collide and are aggregated together.
    """

    key_type: str
    fields: dict[str, str]
    totals: dict[str, np.ufunc]
    answer_type: str
    expand: Callable[[Arrays], Arrays] = dict
    scatter: Callable[[np.ndarray], np.ndarray] = np.asarray


class KeyAggregates(NamedTuple):
    """A bucket's sorted distinct ``keys`` and their ``totals``. ``place`` maps each input entry to its key's index."""

    keys: np.ndarray
    totals: Arrays
    place: np.ndarray


class ShuffleStage:
    """One request/response shuffle between ``num_senders`` senders and about ``num_buckets`` buckets per wave.

    Each team has ``width`` buckets in total. That is a multiple of ``num_waves``, so no bucket spans two waves.
    """

    def __init__(
        self, spec: MessageSpec, num_senders: int, num_buckets: int, num_waves: int
    ):
        self.topic = spec
        self.teams = max(math.ceil(num_senders / TEAM_SIZE), 1)
        self.width = num_waves * math.ceil(num_buckets / self.teams)
        # Relays need the full 64-bit keys to repartition them.
        self.fields = {"key": spec.key_type if self.teams == 1 else "u8"} | spec.fields
        self.schema = ", ".join(
            ["bucket long, block long", *(f"{name} binary" for name in self.fields)]
        )

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's bucket within a team, using only the upper 32 bits of its hash."""
        shift = np.uint64(32)
        return (
            (self.topic.scatter(keys) >> shift) * np.uint64(self.width) >> shift
        ).view(np.int64)

    def _deal(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray | slice]:
        buckets = self.bucket_of(keys)
        return (
            (buckets, slice(None))
            if (buckets[1:] >= buckets[:-1]).all()
            else sort_with_order(buckets)
        )

    def ask(self, sender: int, team: int, columns: Sequence[np.ndarray]) -> list:
        """Build a sender's requests as columns matching ``schema``, from its keys and one array per field."""
        buckets, order = self._deal(columns[0])
        starts = np.flatnonzero(run_start_mask(buckets))
        offsets = np.append(starts, len(buckets))
        arrays = (
            column[order].astype(dtype)
            for column, dtype in zip(columns, self.fields.values(), strict=True)
        )
        bucket_ids = team % self.teams * self.width + buckets[starts]
        return [
            bucket_ids,
            np.full(len(starts), sender),
            *(binary_array(array, offsets) for array in arrays),
        ]

    def received(self, requests: pa.Table, field: str) -> np.ndarray:
        """Decode one field of a bucket's requests, concatenated across senders."""
        return (
            text_bytes(requests[field].combine_chunks())[0]
            .copy()
            .view(self.fields[field])
        )

    def _offsets(self, requests: pa.Table) -> np.ndarray:
        return (
            text_bytes(requests["key"].combine_chunks())[1]
            // np.dtype(self.fields["key"]).itemsize
        )

    def tally(self, requests: pa.Table) -> KeyAggregates:
        """Aggregate a bucket's requests by key."""
        entries = {name: self.received(requests, name) for name in self.fields}
        values = self.topic.expand(
            entries
            | {
                "block": requests["block"].to_numpy()[
                    offsets_to_segment_ids(self._offsets(requests))
                ]
            }
        )
        keys, order = sort_with_order(entries["key"].astype(np.uint64, copy=False))
        starts = np.flatnonzero(run_start_mask(keys))
        key_indices = np.empty(len(keys), np.int64)
        key_indices[order] = offsets_to_segment_ids(np.append(starts, len(keys)))
        totals = {
            name: reducer.reduceat(
                values[name][order].astype(np.int64, copy=False), starts
            )
            for name, reducer in self.topic.totals.items()
        }
        return KeyAggregates(keys[starts], totals, key_indices)

    def reply(self, requests: pa.Table, results: np.ndarray) -> pa.Table:
        """Pack a bucket's results, one per request entry, into rows matching ``RESPONSE_SCHEMA``."""
        packed = binary_array(
            results.astype(self.topic.answer_type), self._offsets(requests)
        )
        return requests.select(["bucket", "block"]).append_column("answer", packed)

    def answers_to(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode a sender's responses into one result per key, in the order of the requested ``keys``."""
        results = np.empty(len(keys), self.topic.answer_type)
        data, _ = text_bytes(responses.sort_by("bucket")["answer"].combine_chunks())
        results[self._deal(keys)[1]] = data.view(results.dtype)
        return results


class _RelayLevel(NamedTuple):
    """One level of the aggregation tree: stored requests from the ``inward`` stage, to be forwarded via ``onward``."""

    questions: DataFrame
    inward: ShuffleStage
    onward: ShuffleStage
    size: int

    def pass_on(self) -> DataFrame:
        requests, inbound, outbound, size = self
        output_schema = arrow_schema(outbound.schema)

        def combine(bucket_requests: pa.Table) -> pa.Table:
            relay_id = bucket_requests["bucket"][0].as_py()
            aggregates = inbound.tally(bucket_requests)
            return as_table(
                outbound.ask(
                    relay_id,
                    relay_id // inbound.width,
                    [aggregates.keys, *aggregates.totals.values()],
                ),
                output_schema,
            )

        return grouped(requests, "bucket", size).applyInArrow(combine, outbound.schema)

    def hand_back(self, responses: DataFrame) -> DataFrame:
        requests, inbound, outbound, size = self

        def route_responses(
            bucket_requests: pa.Table, bucket_responses: pa.Table
        ) -> pa.Table:
            aggregates = inbound.tally(bucket_requests)
            return inbound.reply(
                bucket_requests,
                outbound.answers_to(aggregates.keys, bucket_responses)[
                    aggregates.place
                ],
            )

        responses_by_relay = grouped(
            responses.withColumnRenamed("block", "relay"), "relay", size
        )
        return (
            grouped(requests, "bucket", size)
            .cogroup(responses_by_relay)
            .applyInArrow(route_responses, RESPONSE_SCHEMA)
        )


class Wave(NamedTuple):
    """The requests for a range of final-stage ``buckets``, about ``size`` bytes, and the relays they passed through."""

    questions: DataFrame
    buckets: range
    size: int
    levels: Sequence[_RelayLevel]
    store: Store

    def by_bucket(self, rows: DataFrame) -> GroupedData:
        """Filter requests, or any rows with a ``bucket`` column, to this wave's buckets and group by bucket."""
        return grouped(
            rows.filter(rows["bucket"].between(self.buckets[0], self.buckets[-1])),
            "bucket",
            self.size,
        )

    def deliver(self, responses: DataFrame) -> DataFrame:
        """Route responses back to their blocks for :meth:`Blocks.map_with`. The result stays valid after the wave."""
        responses = responses.select("bucket", "block", "answer")
        for level in reversed(self.levels):
            responses = level.hand_back(responses)
        return self.store(responses, COMPRESSION_OPTIONS) if self.levels else responses


class Exchange:
    """One request/response round across all blocks.

    ``request_fn(rows)`` returns a block's distinct keys followed by one array per field; ``keys_per_byte`` is only used
    to size the buckets. Blocks send requests and decode responses through the ``first`` stage. In the ``last`` stage,
    each key maps to a single bucket.
    """

    def __init__(
        self,
        blocks: Blocks,
        spec: MessageSpec,
        request_fn: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
        keys_per_byte: float,
        store: Store,
    ):
        self._blocks = blocks
        self._question = request_fn
        self._store = store
        self._waves = NUM_WAVES if blocks.count > TEAM_SIZE else 1
        keys_per_wave = blocks.text_bytes * keys_per_byte / self._waves
        self._wave_bytes = math.ceil(keys_per_wave * _KEY_BYTES)
        num_buckets = max(
            math.ceil(keys_per_wave / KEYS_PER_BUCKET),
            task_count(blocks.table.sparkSession),
        )
        self._hops = [ShuffleStage(spec, blocks.count, num_buckets, self._waves)]
        relay_spec = spec._replace(fields=dict.fromkeys(spec.totals, "i8"), expand=dict)
        while self._hops[-1].teams > 1:
            self._hops.append(
                ShuffleStage(relay_spec, self._hops[-1].teams, num_buckets, self._waves)
            )
        self.first, self.last = self._hops[0], self._hops[-1]

    @property
    def is_relayed(self) -> bool:
        """Whether requests pass through relays, and are therefore processed in multiple waves."""
        return len(self._hops) > 1

    def _wave(self, buckets: range, store: Store) -> Wave:
        first_stage = self.first
        last_stage = self.last
        request_fn = self._question

        def build_requests(block: int, rows: pa.RecordBatch) -> list:
            columns = request_fn(rows)
            if len(buckets) < last_stage.width:
                bucket_ids = last_stage.bucket_of(columns[0])
                in_wave = np.flatnonzero(
                    (bucket_ids >= buckets.start) & (bucket_ids < buckets.stop)
                )
                columns = [column[in_wave] for column in columns]
            return first_stage.ask(
                block, mix(np.array([block], np.uint64)).item(), columns
            )

        requests = self._blocks.map(build_requests, first_stage.schema)
        levels = []
        for inbound, outbound in pairwise(self._hops):
            levels.append(
                _RelayLevel(store(requests), inbound, outbound, self._wave_bytes)
            )
            requests = levels[-1].pass_on()
        return Wave(requests, buckets, self._wave_bytes, levels, self._store)

    def in_waves(self, job: Callable[[Wave], DataFrame]) -> DataFrame:
        """Run ``job`` on each wave and union the results.

        ``job`` must store or deliver its rows, because a wave's relay data is deleted before the next wave starts.
        """
        width = self.last.width // self._waves
        results = []
        for start in range(0, self.last.width, width):
            with scratch(self._blocks.table.sparkSession) as store:
                results.append(job(self._wave(range(start, start + width), store)))
        return reduce(DataFrame.union, results)

    def answer(self, response_fn: Callable[..., np.ndarray]) -> DataFrame:
        """Compute each key's result with ``response_fn(**totals)`` and route the responses back to their blocks."""
        stage = self.last

        def build_responses(requests: pa.Table) -> pa.Table:
            aggregates = stage.tally(requests)
            return stage.reply(
                requests, response_fn(**aggregates.totals)[aggregates.place]
            )

        return self.in_waves(
            lambda wave: wave.deliver(
                wave.by_bucket(wave.questions).applyInArrow(
                    build_responses, RESPONSE_SCHEMA
                )
            )
        )
