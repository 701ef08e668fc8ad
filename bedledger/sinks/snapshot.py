"""A published table with atomic overwrites and appends.

Overwriting a path in place deletes the old rows before the new ones exist. Instead, every write
goes to a new folder, and only once it completes does a small commit file list the folders that now
make up the table::

    <target>/_data/write=<id>/part-*.parquet
    <target>/_commits/0000000001.json

Readers use the latest commit, so failed or interrupted writes are never visible, and a reader that
started earlier keeps a consistent snapshot. The underscore prefix hides the data from tools that
read the target as a plain folder, which would otherwise include superseded rows. A target supports
only one writer at a time.

A run deletes the folders it wrote once a few newer versions have superseded them, which bounds the
storage used by a stream or a long-running application. It never deletes another run's folders.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bedledger.files import Files, OwnedFolders

DATA_DIR = "_data"
# The data is mostly text, which compresses much better with zstd than with Snappy.
COMPRESSION_CODEC = "zstd"
# Session config key for the number of superseded versions that remain readable.
RETAINED_VERSIONS_SETTING = "spark.bedledger.keptVersions"
DEFAULT_RETAINED_VERSIONS = 2
# Tiered compaction fan-in: this many folders of one tier are merged into one folder of the next.
MERGE_FACTOR = 16
# Sentinel commit number for a folder whose write has not been committed.
UNCOMMITTED = 0

_OWN_FOLDERS = OwnedFolders()


@dataclass(frozen=True)
class Commit:
    """Metadata describing the state of a table after a write."""

    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    rows_written: int = 0
    position: int | None = None
    basis: str | None = None
    # Commit number of the last full overwrite.
    generation: int = 0
    # Commit number of the last compaction of appended partitions.
    compaction: int = 0
    buckets: int = 1


class Snapshot:
    """A table at ``path``, in files of at most ``rows_per_file`` rows (0 for no limit).

    A write may record a ``position``: a monotonically increasing offset, such as a batch ID, that
    tracks how much input has been processed. Data and position are committed atomically, so
    ``has_applied`` tells a restarted job exactly which batches to skip. Every write also records
    ``basis``, a fingerprint of the slowly changing inputs, so ``is_current`` can detect changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rows_per_file: int = 0,
        basis: str | None = None,
    ):
        self.spark = spark
        self.rows_per_file = rows_per_file
        self.basis = basis
        self._files = Files(spark, path)
        self._known = Commit()
        self.path = self._files.root

    def last_commit(self) -> Commit:
        """Return the latest commit. Its number is 0 if nothing has been published."""
        if self._known.number == 0 or self._files.exists(
            _commit_file_path(self._known.number + 1)
        ):
            self._known = Commit(
                **json.loads(self._files.read_last("_commits/*.json") or "{}")
            )
        return self._known

    def exists(self) -> bool:
        return self.last_commit().number > 0

    def is_current(self) -> bool:
        return self.exists() and self.last_commit().basis == self.basis

    def position(self) -> int | None:
        return self.last_commit().position

    def has_applied(self, position: int | None) -> bool:
        committed_position = self.position()
        return (
            position is not None
            and committed_position is not None
            and position <= committed_position
        )

    def read(self) -> DataFrame:
        """Read the latest committed version. Later writes don't affect the returned DataFrame."""
        commit = self._published()
        return self._scan(commit, commit.folders)

    def replace(self, df: DataFrame, position: int | None = None) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return self._publish(self._blank(), df, [], position)

    def append(
        self, df: DataFrame, position: int | None = None, tidy: bool = True
    ) -> int:
        """Append ``df`` unless ``position`` is already applied. Return the number of rows written.

        With ``tidy``, folders from earlier appends are compacted periodically.
        """
        if self.has_applied(position):
            return 0
        if tidy:
            self._tidy()
        base = self.last_commit()
        return self._publish(base, df, base.folders, position)

    def compact(self) -> None:
        """Compact the whole table by rewriting it in a single write."""
        self.replace(self.read(), self.position())

    def folders(self) -> list[str]:
        """Return the paths of the folders referenced by the latest commit."""
        return [f"{self.path}/{folder}" for folder in self.last_commit().folders]

    def unused_folders(self) -> list[str]:
        """List folders of superseded or failed writes, for a retention job to delete between writes."""
        all_folders = self._files.matching(
            f"{DATA_DIR}/write=*", f"{DATA_DIR}/*=*/write=*"
        )
        return sorted(
            {f"{self.path}/{folder}" for folder in all_folders} - set(self.folders())
        )

    def clear_replaced(self, retained_versions: int = 0) -> None:
        """Delete this run's uncommitted writes and superseded versions.

        The latest ``retained_versions`` superseded versions are kept. Retained data is never
        modified, so this is safe to interrupt and retry at any point.
        """
        if retained_versions < 0:
            raise ValueError("the number of versions to keep can't be negative")
        commit = self.last_commit()
        _OWN_FOLDERS.used(self._files, commit.folders, commit.number)
        _OWN_FOLDERS.remove_unused(
            self._files, since=max(commit.number - retained_versions, UNCOMMITTED + 1)
        )

    def _kept_versions(self) -> int:
        return max(
            int(
                self.spark.conf.get(
                    RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS)
                )
            ),
            1,
        )

    def _blank(self) -> Commit:
        """Return an empty base commit for a full overwrite."""
        number = self.last_commit().number
        return Commit(number, generation=number + 1)

    def _tidy(self) -> None:
        """Run tiered compaction on recent appends.

        After n appends there are O(log n) folders, and each row has been rewritten O(log n) times.
        """
        base, tier_size = self.last_commit(), 1
        while (base.number + 1) % (tier_size * MERGE_FACTOR) == 0:
            tier_size *= MERGE_FACTOR
        older_folders = [
            folder
            for folder in base.folders
            if parse_commit_number(folder) <= base.number + 1 - tier_size
        ]
        if recent_folders := base.folders[len(older_folders) :]:
            self._publish(base, self._scan(base, recent_folders), older_folders, None)

    def _published(self) -> Commit:
        commit = self.last_commit()
        if commit.number == 0:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return commit

    def _publish(
        self, base: Commit, df: DataFrame, kept: Sequence[str], position: int | None
    ) -> int:
        """Write ``df`` and commit it, with the ``kept`` folders, as the version after ``base``."""
        return self._commit(
            base, df.schema, partial(self._write, base, df), kept, position
        )

    def _commit(
        self,
        base: Commit,
        schema: StructType,
        write_fn: Callable[[str], tuple[list[str], int]],
        kept: Sequence[str],
        position: int | None,
    ) -> int:
        """Call ``write_fn`` with a new write ID, then commit its folders along with ``kept``."""
        if (
            kept
            and schema.simpleString() != StructType.fromJson(base.schema).simpleString()
        ):
            raise ValueError(f"the new rows don't have the columns of {self.path}")
        number = base.number + 1
        folders, row_count = write_fn(f"{number}-{uuid.uuid4().hex[:12]}")
        commit = replace(
            base,
            number=number,
            schema=schema.jsonValue(),
            folders=[*kept, *folders],
            rows_written=row_count,
            position=base.position if position is None else position,
            basis=self.basis,
        )
        self._files.create(_commit_file_path(number), json.dumps(asdict(commit)))
        self._known = commit
        _OWN_FOLDERS.made(self._files, folders, number)
        self.clear_replaced(self._kept_versions())
        return row_count

    def _read_commit(self, number: int) -> Commit:
        return Commit(
            **json.loads(self._files.read_last(_commit_file_path(number)) or "{}")
        )

    def _write(
        self, base: Commit, df: DataFrame, write_id: str
    ) -> tuple[list[str], int]:
        """Write ``df`` and return the new folders and the row count observed during the write."""
        folder = f"{DATA_DIR}/write={write_id}"
        observation = Observation()
        _OWN_FOLDERS.made(self._files, [folder], UNCOMMITTED)
        self._save(
            df.observe(observation, F.count("*").alias("rows")), f"{self.path}/{folder}"
        )
        return [folder], observation.get["rows"]

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns)
        return self._load(schema, [f"{self.path}/{folder}" for folder in folders])

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.option("maxRecordsPerFile", self.rows_per_file).parquet(
            path, compression=COMPRESSION_CODEC
        )

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)


def write_snapshot(df: DataFrame, root: str, name: str) -> int:
    """Fully refresh the target ``name`` under ``root`` and return the number of rows written."""
    return Snapshot(df.sparkSession, f"{root}/{name}").replace(df)


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the latest committed version of the target ``name`` under ``root``."""
    return Snapshot(spark, f"{root}/{name}").read()


def list_snapshots(spark: SparkSession, root: str) -> list[Snapshot]:
    """List the tables published under ``root``, including internal tables nested in job targets."""
    files = Files(spark, root)
    commit_dirs = files.matching("*/_commits", "*/*/_commits")
    return [
        Snapshot(spark, f"{files.root}/{commit_dir.removesuffix('/_commits')}")
        for commit_dir in commit_dirs
    ]


def parse_commit_number(folder: str) -> int:
    """Parse the commit number from the write ID in a folder path."""
    return int(folder.rpartition("write=")[2].partition("-")[0])


def _commit_file_path(number: int) -> str:
    return f"_commits/{number:010}.json"
