"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Entries created by Spark's writers: part files, the success marker and uncommitted task attempts.
WRITER_OUTPUT_PATTERN = re.compile(
    r"part-\d+-[0-9a-f-]{36}[.-]c\d+(\.csv|(\.\w+)?\.parquet)|_SUCCESS|_temporary"
)


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


class Files:
    """File operations on paths relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str = ""):
        return self._new_path(f"{self.root}/{name}")

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path())

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def matching(self, *patterns: str) -> list[str]:
        """Return the relative paths that match any of the glob patterns."""
        return [
            "/".join(status.getPath().toString().split("/")[-len(pattern.split("/")) :])
            for pattern in patterns
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def entries(self, folder: str) -> list[str]:
        """List the entry names in a folder, or return an empty list if it doesn't exist."""
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return [statuses[index].getPath().getName() for index in range(len(statuses))]

    def foreign_entries(self, folder: str) -> list[str]:
        """List the entries in an output folder that were not created by a Spark writer."""
        return [
            name
            for name in self.entries(folder)
            if not WRITER_OUTPUT_PATTERN.fullmatch(name)
        ]

    def read_last(self, pattern: str) -> str | None:
        """Read the matching file whose name sorts last, or return None if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        if not matches:
            return None
        stream = self._fs.open(matches[len(matches) - 1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"{self.root}/{new_name} is in the way")

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        final_path = self._path(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(f"{self.root}/{name} was created by another writer")


class OwnedFolders:
    """Track the folders created by this run, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._last_use: dict[str, dict[str, int]] = defaultdict(dict)

    def made(self, files: Files, names: Iterable[str], used_at: int) -> None:
        self._last_use[files.root].update(dict.fromkeys(names, used_at))

    def used(self, files: Files, names: Iterable[str], used_at: int) -> None:
        self.made(files, self._last_use[files.root].keys() & set(names), used_at)

    def remove_unused(self, files: Files, since: int) -> None:
        """Delete owned folders last used before ``since``, preserving entries added by others."""
        owned_folders = self._last_use[files.root]
        for folder in [
            folder for folder, used_at in owned_folders.items() if used_at < since
        ]:
            entries = files.entries(folder)
            output_paths = [
                f"{folder}/{name}"
                for name in entries
                if WRITER_OUTPUT_PATTERN.fullmatch(name)
            ]
            for name in [folder] if len(output_paths) == len(entries) else output_paths:
                files._fs.delete(files._path(name), True)
            del owned_folders[folder]


class TemporaryFolder(Files):
    """A uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/bedledger-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path())
        self._fs.deleteOnExit(self._path())

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._path(), True)
        self._fs.cancelDeleteOnExit(self._path())
