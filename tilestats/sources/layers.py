"""Write, read and compact the Parquet directories of a :mod:`versioned table <tilestats.sources.versioned>`.

Every write creates a new, immutable ``version=*`` directory. Its data for one partition is called a *layer*.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tilestats.filesystem import Folder
from tilestats.sources.partitions import cluster_for_write
from tilestats.sources.skipping import (
    SortKey,
    KeyRanges,
    build_range_filter,
    compute_file_ranges,
    compute_key_ranges,
    find_overlapping_files,
)

_KEY_RANGES_FILE = "_spans.json"

# Version directories created by this process. No others are ever deleted.
_written_by_this_run: set[str] = set()


@dataclass(frozen=True)
class Layout:
    """Storage layout of a table: partitioned by ``keys`` and optionally sorted by ``order`` for data skipping.

    ``combine`` merges the rows of several layers into the table's rows. Its input has a chronological ``version``.
    """

    schema: str
    keys: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    compression: str = "snappy"
    order: SortKey | None = None

    @cached_property
    def fields(self) -> StructType:
        """The parsed schema."""
        return StructType.fromDDL(self.schema)

    def combined(self, df: DataFrame) -> DataFrame:
        """Merge layer rows with ``combine``, if set, and select the schema's columns."""
        return (self.combine(df) if self.combine else df).selectExpr(*self.fields.names)

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows of a sorted table so that the files of a partition have disjoint key ranges."""
        return (
            df.repartitionByRange(*self.keys, self.order.column) if self.order else df
        )


@dataclass(frozen=True)
class Layers:
    """A set of layers in a table's ``home`` subdirectory. ``stacks`` lists each partition's versions, oldest first."""

    spark: SparkSession
    folder: Folder
    home: str
    layout: Layout
    stacks: Mapping[str, Sequence[str]]

    def only(self, partitions: Iterable[str]) -> "Layers":
        """Return the layers of the given partitions."""
        return replace(
            self,
            stacks={
                name: self.stacks[name]
                for name in sorted(self.stacks.keys() & partitions)
            },
        )

    def without(self, partitions: Iterable[str]) -> "Layers":
        """Return the layers of all but the given partitions."""
        return self.only(self.stacks.keys() - partitions)

    def apart_from(self, other: "Layers") -> "Layers":
        """Return the layers that are not in ``other``."""
        remaining = {
            name: [v for v in versions if v not in other.stacks.get(name, ())]
            for name, versions in self.stacks.items()
        }
        return replace(
            self,
            stacks={name: versions for name, versions in remaining.items() if versions},
        )

    def are_stored(self) -> bool:
        """Return whether all layer directories still exist."""
        return all(
            self.folder.exists(f"{self.home}{v}/{name}")
            for name, versions in self.stacks.items()
            for v in versions
        )

    def under(self, newer: "Layers") -> "Layers":
        """Return these layers with the ``newer`` layers appended to each partition."""
        names = sorted({*self.stacks, *newer.stacks})
        return replace(
            self,
            stacks={
                name: [*self.stacks.get(name, ()), *newer.stacks.get(name, ())]
                for name in names
            },
        )

    def stacked(self) -> "Layers":
        """Return the layers of partitions that have more than one layer."""
        return self.only(
            name for name, versions in self.stacks.items() if len(versions) > 1
        )

    def _path(self, name: str = "") -> str:
        return f"{self.folder.path}/{self.home}{name}"

    def _load(self, relative_paths: Iterable[str]) -> DataFrame:
        paths = list(map(self._path, relative_paths))
        reader = self.spark.read.schema(
            StructType([*self.layout.fields]).add("version", "string")
        )
        return (
            reader.option("basePath", self._path()).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def scan(self) -> DataFrame:
        """Read the stored rows without merging them, each with its ``version``."""
        return self._load(
            f"{version}/{name}"
            for name, versions in self.stacks.items()
            for version in versions
        )

    def read(self) -> DataFrame:
        """Read the merged rows. Single-layer partitions are read without a shuffle."""
        multi_layer = self.stacked()
        df = (
            self.without(multi_layer.stacks)
            .scan()
            .selectExpr(*self.layout.fields.names)
        )
        return (
            df.union(self.layout.combined(multi_layer.scan()))
            if multi_layer.stacks
            else df
        )

    def scan_spans(self, key_ranges: KeyRanges) -> DataFrame:
        """Like :meth:`scan`, but open only files overlapping ``key_ranges``. May also return rows between ranges."""
        versions_by_partition = self.only(key_ranges).stacks
        files = []
        for version in sorted(
            {
                version
                for versions in versions_by_partition.values()
                for version in versions
            }
        ):
            for name, file_ranges in self.folder.read_json(
                f"{self.home}{version}/{_KEY_RANGES_FILE}"
            ).items():
                if version in versions_by_partition.get(name, ()):
                    files += [
                        f"{version}/{name}/{file}"
                        for file in find_overlapping_files(
                            file_ranges, key_ranges[name]
                        )
                    ]
        return self._load(files).filter(
            build_range_filter(self.layout.order.column, key_ranges)
        )

    def scan_matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the stored rows with ``keys`` on the sort key and any partition columns present in ``keys``."""
        layout, key_ranges = self.layout, {}
        if self.stacks and set(layout.keys) <= set(keys.columns):
            key_ranges = compute_key_ranges(keys, layout.keys, layout.order)
        elif self.stacks and (
            global_ranges := compute_key_ranges(keys, (), layout.order).get("")
        ):
            key_ranges = dict.fromkeys(self.stacks, global_ranges)
        return self.scan_spans(key_ranges).join(keys, keys.columns, "left_semi")

    def write(self, df: DataFrame, version_number: int) -> "Layers":
        """Write ``df`` as a new version, without a shuffle, and return only the new layers."""
        layout = self.layout
        version = f"version={version_number:08d}_{uuid.uuid4().hex}"
        typed_df = df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in layout.fields
            )
        )
        writer = typed_df.write
        if layout.order:
            writer = typed_df.sortWithinPartitions(
                *layout.keys, layout.order.column
            ).write
            writer = writer.option("maxRecordsPerFile", layout.order.rows_per_file)
        writer.parquet(
            self._path(version),
            partitionBy=list(layout.keys),
            compression=layout.compression,
        )
        _written_by_this_run.add(self._path(version))

        new_layers = replace(
            self, stacks={name: [version] for name in self._partitions_in(version)}
        )
        if layout.order and new_layers.stacks:
            file_ranges = compute_file_ranges(
                new_layers.scan(), layout.order.column, len(layout.keys)
            )
            self.folder.write_json(
                f"{self.home}{version}/{_KEY_RANGES_FILE}", file_ranges
            )
        return new_layers

    def _partitions_in(self, version: str) -> list[str]:
        return (
            self.folder.descendants(self.home + version, len(self.layout.keys))
            if self.layout.keys
            else [""]
        )

    def surplus(self, max_layers: int) -> "Layers":
        """Select the layers to compact in partitions that have more than ``max_layers``.

        Takes the newest layers, at least two, starting at the first one that is no larger than all later ones combined.
        """

        def select_versions(name: str) -> Sequence[str]:
            sizes = [
                self.folder.size(f"{self.home}{version}/{name}")
                for version in self.stacks[name]
            ]
            start = next(
                (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
                -2,
            )
            return self.stacks[name][start:]

        return replace(
            self,
            stacks={
                name: select_versions(name)
                for name in self.stacks
                if len(self.stacks[name]) > max_layers
            },
        )

    def folded(self, to_compact: "Layers", version_number: int) -> "Layers":
        """Rewrite ``to_compact``, which must be the newest layers, as one version and return the updated layers."""
        if not to_compact.stacks:
            return self
        df = self.layout.combined(to_compact.scan())
        df = (
            self.layout.in_ranges(df)
            if self.layout.order
            else cluster_for_write(df, self.layout.keys)
        )
        retained = {
            name: versions[: len(versions) - len(to_compact.stacks.get(name, ()))]
            for name, versions in self.stacks.items()
        }
        return replace(self, stacks=retained).under(self.write(df, version_number))

    def _unused(self) -> list[tuple[str, str]]:
        unused_dirs = []
        for version in (
            name for name in self.folder.names(self.home) if name.startswith("version=")
        ):
            used = {
                name for name, versions in self.stacks.items() if version in versions
            }
            unused = [
                f"{version}/{name}"
                for name in self._partitions_in(version)
                if name not in used
            ]
            unused_dirs += [(version, name) for name in (unused if used else [version])]
        return unused_dirs

    def unused_folders(self) -> list[str]:
        """List the directories in ``home`` that these layers do not reference."""
        return [self._path(name) for _, name in self._unused()]

    def remove_own_unused(self) -> list[str]:
        """Delete the :meth:`unused_folders` written by this process and return their paths."""
        removable = [
            name
            for version, name in self._unused()
            if self._path(version) in _written_by_this_run
        ]
        for name in removable:
            self.folder.remove(self.home + name)
        return list(map(self._path, removable))
