"""Exactly-once updates on plain Parquet.

A merge reads the table it modifies, so it cannot overwrite in place, and it must not be applied twice. Each update
therefore writes a new directory and then publishes a small commit file listing the current *layers* of every
partition. The update takes effect only once that file exists.

An update either overwrites partitions or appends a delta layer to them. An append writes only the new rows, and layers
are merged on read. When too many layers accumulate they are compacted, smallest first, so the commit file stays small
and each row is rewritten only a logarithmic number of times.

An aggregate table can track its source rows in a *ledger*. The table and its ledger are published in the same commit.

Commit files are retained, so an earlier snapshot can be read or restored as long as its layers still exist.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tilestats.filesystem import Folder
from tilestats.sources.layers import Layers, Layout
from tilestats.sources.partitions import partition_name
from tilestats.sources.skipping import SortKey
from tilestats.workspace import fine_splits, run_concurrently, task_count

Partition = tuple

MAX_LAYERS = 8
LEDGER_FOLDER = "_ledger"

_WHOLE_TABLE: tuple[Partition, ...] = ((),)
_EMPTY_COMMIT = {"commits": 0, "batch": None, "layers": {}}


def _commit_file(number: int) -> str:
    return f"commit-{number:08d}.json"


def latest_commit(spark: SparkSession, path: str) -> dict | None:
    """Return the latest commit of the table at ``path``, or ``None`` if the table does not exist.

    Commit numbers are contiguous, so a binary search finds the latest without listing the full history.
    """
    folder, upper_bound = Folder(spark, path), 1

    def is_missing(number: int) -> bool:
        return not folder.exists(_commit_file(number))

    if not folder.is_folder() or is_missing(0):
        return None
    while not is_missing(upper_bound):
        upper_bound *= 2
    return folder.read_json(
        _commit_file(
            bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing) - 1
        )
    )


class AppendResult(NamedTuple):
    """The appended ``rows`` as read back from storage, and the ``earlier`` layers that existed before the append."""

    rows: DataFrame
    earlier: Layers


class VersionedTable:
    """A versioned Parquet table, opened at its latest commit. Supports a single writer and concurrent readers.

    ``properties`` must be the same for all updates. ``schema``, ``keys``, ``combine``, ``compression`` and ``order``
    define the table's :class:`~tilestats.sources.layers.Layout`. A ``ledger`` uses the same partition keys. Opening a
    directory that contains anything other than a versioned table raises ``FileExistsError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
        properties: Mapping | None = None,
        compression: str = "snappy",
        order: SortKey | None = None,
        ledger: Layout | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._layout = Layout(schema, tuple(keys), combine, compression, order)
        self._ledger_layout = ledger or self._layout
        self.properties = dict(properties or {})
        self._state = latest_commit(spark, path) or _EMPTY_COMMIT
        if not self.commits and not all(
            name.startswith("version=") for name in self._folder.names()
        ):
            raise FileExistsError(
                f"{path} holds something other than a table with commit files"
            )
        sort_metadata = {"sorted_by": order.column} if order else {}
        self._shape = {
            "columns": self._layout.fields.names,
            **sort_metadata,
            **self.properties,
        }
        if self._state.get("shape", self._shape) != self._shape:
            raise ValueError(
                f"{path} holds {self._state['shape']}; rows with {self._shape} need a folder of their own"
            )

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    @property
    def commits(self) -> int:
        """The number of commits."""
        return self._state["commits"]

    @property
    def batch(self) -> str | None:
        """The batch ID of the latest commit, if any."""
        return self._state["batch"]

    @property
    def notes(self) -> dict:
        """Custom table metadata. Each entry persists until a commit overwrites it or sets it to ``None``."""
        return self._state.get("notes", {})

    @property
    def layers(self) -> Layers:
        """The current data layers."""
        return Layers(
            self._spark, self._folder, "", self._layout, self._state["layers"]
        )

    @property
    def ledger(self) -> Layers:
        """The ledger layers, covering only partitions for which every update supplied ledger entries."""
        layers_by_partition = self._state.get("ledger", {})
        return Layers(
            self._spark,
            self._folder,
            f"{LEDGER_FOLDER}/",
            self._ledger_layout,
            layers_by_partition,
        )

    def _edition(self, state: dict) -> "VersionedTable":
        snapshot = copy(self)
        snapshot._state = state
        return snapshot

    def as_of(self, commit: int) -> "VersionedTable":
        """Return the snapshot at ``commit``, numbered from 0. Callers must treat it as read-only."""
        if not 0 <= commit < self.commits:
            raise ValueError(
                f"{self.path} has no commit {commit}; it has {self.commits}, numbered from 0"
            )
        return self._edition(self._folder.read_json(_commit_file(commit)))

    def previous(self) -> "VersionedTable":
        """Return the snapshot before the latest commit, or an empty one if there is no earlier commit."""
        return (
            self.as_of(self.commits - 2)
            if self.commits > 1
            else self._edition(_EMPTY_COMMIT)
        )

    def readable(self) -> "VersionedTable":
        """Return this snapshot, or raise ``ValueError`` if any of its layers have been deleted."""
        if not self.layers.are_stored():
            raise ValueError(
                f"Layers of commit {self.commits - 1} of {self.path} have been removed"
            )
        return self

    def partitions_without_ledger(self) -> set[str]:
        """Return the partitions that have data but no ledger of their source rows."""
        return self.layers.stacks.keys() - self.ledger.stacks.keys()

    def has_applied(self, batch: str) -> bool:
        """Return whether a batch with this ID has been committed."""
        return batch == self._state["batch"] or self._folder.exists(
            _batch_marker_file(batch)
        )

    def combined(self, rows: DataFrame) -> DataFrame:
        """Merge rows read from individual layers into logical table rows."""
        return self._layout.combined(rows)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of the whole table by default."""
        return (
            self.layers
            if partitions is None
            else self.layers.only(self._names(partitions))
        ).read()

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the current rows of a sorted table that match ``keys``, skipping files that cannot contain them."""
        return self.combined(self.layers.scan_matching(keys))

    def _names(self, partitions: Iterable[Partition]) -> set[str]:
        return {partition_name(self._layout.keys, values) for values in partitions}

    def _write(self, rows: DataFrame, entries: DataFrame | None) -> Sequence[Layers]:
        """Write and return new data and ledger layers without committing them."""
        rows = self._layout.in_ranges(rows)
        if entries is None:
            return self.layers.write(rows, self.commits), self.ledger.only(())
        write_args = [
            (self.layers, rows, self.commits),
            (self.ledger, entries, self.commits),
        ]
        with fine_splits(self._spark):
            return run_concurrently(self._spark, Layers.write, write_args)

    def _publish(
        self,
        batch: str | None,
        layers: Layers,
        ledger: Layers,
        notes: Mapping | None = None,
    ) -> None:
        """Write the next commit file.

        A commit records only its own batch ID, so a marker for the previous batch is written first to avoid losing it.
        """
        previous_batch = self._state["batch"]
        if previous_batch is not None and not self._folder.exists(
            _batch_marker_file(previous_batch)
        ):
            self._folder.write_json(_batch_marker_file(previous_batch), previous_batch)
        state = {
            "commits": self.commits + 1,
            "batch": batch,
            "shape": self._shape,
            "layers": layers.stacks,
        }
        merged_notes = {
            name: value
            for name, value in {**self.notes, **(notes or {})}.items()
            if value is not None
        }
        optional_fields = {"ledger": ledger.stacks, "notes": merged_notes}
        state |= {name: value for name, value in optional_fields.items() if value}
        self._folder.write_json(_commit_file(self.commits), state, replace=False)
        self._state = state

    def commit(
        self,
        batch: str | None,
        rows: DataFrame,
        partitions: Sequence[Partition] | None = _WHOLE_TABLE,
        entries: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite ``partitions`` (all if ``None``) with ``rows``, and their ledger with ``entries``.

        If a ``batch`` ID is given, it is recorded as applied.
        """
        if batch is not None and self.has_applied(batch):
            raise ValueError(f"Batch {batch!r} has already been applied to {self.path}")
        new_layers, new_ledger = self._write(rows, entries)
        written_partitions = {*new_layers.stacks, *new_ledger.stacks}
        all_partitions = {*self.layers.stacks, *self.ledger.stacks, *written_partitions}
        replaced = all_partitions if partitions is None else self._names(partitions)
        if not replaced.issuperset(written_partitions):
            raise ValueError(
                f"Rows fall outside the named partitions, in {sorted(written_partitions - replaced)}"
            )
        layers = self.layers.without(replaced)
        ledger = self.ledger.without(replaced)
        self._publish(batch, layers.under(new_layers), ledger.under(new_ledger), notes)

    def restate(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Overwrite all data but keep the ledger. ``rows`` must be derived from the same source rows."""
        self._publish(None, self._write(rows, None)[0], self.ledger, notes)

    def append(
        self,
        batch: str | None,
        rows: DataFrame,
        entries: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> AppendResult | None:
        """Append ``rows`` to their partitions as a new layer. Returns ``None`` if the batch was already applied.

        Without ``entries``, the ledger of the affected partitions would be incomplete, so it is dropped.
        """
        if batch is not None and self.has_applied(batch):
            return None
        base_layers, (new_layers, new_ledger) = self.layers, self._write(rows, entries)
        incomplete = self.partitions_without_ledger() | (
            new_layers.stacks.keys() - new_ledger.stacks.keys()
        )
        self._publish(
            batch,
            base_layers.under(new_layers),
            self.ledger.under(new_ledger).without(incomplete),
            notes,
        )
        self._fold(self.layers.surplus(MAX_LAYERS), self.ledger.surplus(MAX_LAYERS))
        return AppendResult(new_layers.scan(), base_layers)

    def merge(
        self,
        batch: str,
        updates: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``combine(existing, updates)``, once per batch."""
        if self.has_applied(batch):
            return
        # Spark does not automatically coalesce the small shuffle partitions of a cached result.
        updates = updates.coalesce(task_count(self._spark)).persist()
        try:
            partitions = sorted(
                tuple(row)
                for row in updates.selectExpr(*self._layout.keys).distinct().collect()
            )
            self.commit(batch, combine(self.read(partitions), updates), partitions)
        finally:
            updates.unpersist()

    def restore(self, commit: int) -> None:
        """Republish the layers, ledger and notes of an earlier commit. Later batches stay marked as applied."""
        snapshot = self.as_of(commit).readable()
        if not snapshot.ledger.are_stored():
            raise ValueError(
                f"The ledger of commit {commit} of {self.path} has been removed"
            )
        if (snapshot.layers, snapshot.ledger, snapshot.notes) != (
            self.layers,
            self.ledger,
            self.notes,
        ):
            self._publish(
                None,
                snapshot.layers,
                snapshot.ledger,
                dict.fromkeys(self.notes) | snapshot.notes,
            )

    def revert(self, commit: int) -> None:
        """Drop the data and ledger layers added by a single :meth:`append`, keeping all others.

        Fails if those layers have since been compacted or overwritten. The batch stays marked as applied, and
        reverting the same commit again is a no-op.
        """
        after = self.as_of(commit)
        reverted = self.notes.get("reverted", [])
        before = after.previous()
        layers = after.layers.apart_from(before.layers)
        ledger = after.ledger.apart_from(before.ledger)
        if before.layers.apart_from(after.layers).stacks:
            raise ValueError(
                f"Commit {commit} of {self.path} is no merge; restore the commit before it instead"
            )
        if commit in reverted:
            return
        if (
            layers.apart_from(self.layers).stacks
            or ledger.only(self.ledger.stacks).apart_from(self.ledger).stacks
        ):
            raise ValueError(
                f"The rows of commit {commit} of {self.path} have since been folded or replaced"
            )
        notes = {"reverted": [*reverted, commit]}
        self._publish(
            None, self.layers.apart_from(layers), self.ledger.apart_from(ledger), notes
        )

    def _fold(self, layers: Layers, ledger: Layers) -> None:
        if layers.stacks or ledger.stacks:
            with fine_splits(self._spark):
                self._publish(
                    None,
                    self.layers.folded(layers, self.commits),
                    self.ledger.folded(ledger, self.commits),
                )

    def compact(self) -> None:
        """Compact each partition into a single layer. The ledger is left as is because it is never merged on read."""
        self._fold(self.layers.stacked(), self.ledger.only(()))

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded or uncommitted updates, which new readers do not need."""
        return self.layers.unused_folders() + self.ledger.unused_folders()

    def expire(self) -> list[str]:
        """Delete and return the obsolete directories written by this process.

        Call this only when no reader is using an older snapshot. Directories written by other runs are kept and
        still appear in :meth:`obsolete_folders`.
        """
        return self.layers.remove_own_unused() + self.ledger.remove_own_unused()


def _batch_marker_file(batch: str) -> str:
    return f"_applied/{hashlib.sha256(batch.encode()).hexdigest()}.json"
