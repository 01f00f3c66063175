"""File utilities for any Hadoop-compatible file system, using the session's Hadoop configuration."""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are relative to it and may contain slashes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._to_path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._gateway = spark.sparkContext._gateway
        self._fs = self._to_path(f"{self.path}/").getFileSystem(self._settings)

    def _entry(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Checks the folder itself if ``name`` is omitted."""
        return self._fs.exists(self._entry(name))

    def names(self, name: str = "") -> list[str]:
        """List the entries of this folder or a subfolder in sorted order, skipping those Spark treats as hidden."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def is_folder(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._fs.isDirectory(self._entry(""))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def descendants(self, name: str, depth: int) -> list[str]:
        """List the paths exactly ``depth`` levels below a subfolder, relative to that subfolder."""
        paths = self.names(name)
        for _ in range(depth - 1):
            paths = [
                f"{parent}/{child}"
                for parent in paths
                for child in self.names(f"{name}/{parent}")
            ]
        return paths

    def signature(self, name: str = "") -> str:
        """Hash the path, size and modification time of every file under an entry, for change detection."""
        files = self._fs.listFiles(self._entry(name), True)
        file_metadata = []
        while files.hasNext():
            status = files.next()
            file_metadata.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(json.dumps(sorted(file_metadata)).encode()).hexdigest()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, name: str, default: Any = None) -> Any:
        """Parse a small JSON file, or return ``default`` if it does not exist."""
        return json.loads(self.read_bytes(name)) if self.exists(name) else default

    def write_json(self, name: str, content: Any, replace: bool = True) -> None:
        """Write a small JSON file atomically."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if replace:
            self.replace_file(temp_name, name)
        else:
            self.rename(temp_name, name)

    def rename(self, source: str, name: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the destination exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        destination = self._entry(name)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._entry(source), destination):
            raise OSError(f"Could not rename {source} to {name} in {self.path}")

    def replace_file(self, source: str, name: str) -> None:
        """Atomically rename a fully written file, overwriting the destination if it exists."""
        if not self.exists(name):
            self.rename(source, name)
            return
        rename_option = self._hadoop.Options.Rename
        overwrite = self._gateway.new_array(rename_option, 1)
        overwrite[0] = rename_option.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(self._entry(source), self._entry(name), overwrite)

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Only use this on entries the caller created."""
        self._fs.delete(self._entry(name), True)

    def _new_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        return name

    def temporary_subfolder(self) -> str:
        """Create a subfolder that is deleted when the application exits, and return its name."""
        name = self._new_subfolder("intermediate")
        self._fs.deleteOnExit(self._entry(name))
        return name

    @contextmanager
    def scratch_subfolder(self, prefix: str = "scratch") -> Iterator[str]:
        """Create a subfolder, yield its name and delete it when the context exits."""
        name = self._new_subfolder(prefix)
        try:
            yield name
        finally:
            self.remove(name)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield an unused staging path in a hidden scratch subfolder. Publish the output by renaming it before exit."""
        with self.scratch_subfolder("_draft") as name:
            yield f"{name}/output"
