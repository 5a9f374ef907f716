"""Versioned outputs with atomic commits.

Spark's ``overwrite`` deletes the old files before writing the new ones, and ``append`` duplicates
rows on retry. Here every write goes to a new directory, and a commit marker makes it visible::

    target/0000000002-5f1c09aa/    ordinary Parquet, CSV or JSON files
    target/_commits/0000000002     commit marker listing the directories in this version
    target/_manifest.txt           for exports, the current data files, one per line

A marker's name is just its version, so only one concurrent writer can publish it. Nothing under a
target is ever deleted; :meth:`VersionedOutput.superseded` lists what a retention job may remove.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeflow.errors import ConcurrentWriteError, EmptyCollectionError
from lodgeflow.operators.joins import null_safe_join
from lodgeflow.operators.ranking import last_per_key
from lodgeflow.sources.folders import Folder

log = logging.getLogger(__name__)

MANIFEST = "_manifest.txt"

# Number of same-tier commits that triggers compaction, for tables read by every micro-batch.
COMPACTION_THRESHOLD = 8

# Number of distinct key hash values (slots) that a clustered table sorts its rows by.
NUM_HASH_SLOTS = 1 << 16

_COMMIT_NAME_PATTERN = r"\d{10}-\w{8}"


class VersionedOutput:
    """A directory of versioned commits. Each commit may contain several datasets in any format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._markers = Folder(spark, f"{self.path}/_commits")
        self._last_read = (0, {})

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max(map(int, self._markers.names(r"\d{10}")), default=0)

    def commits(self) -> list[str]:
        """Return the commit directories in the current version, oldest first."""
        return [f"{self.path}/{name}" for name in self._live(self.version())]

    def folders(self, dataset: str) -> list[str]:
        """Return the directories of ``dataset`` in the current version, oldest first."""
        if not (commits := self.commits()):
            raise EmptyCollectionError(f"nothing has been written to {self.path}")
        return [f"{commit}/{dataset}" for commit in commits]

    def superseded(self) -> list[str]:
        """Return the directories no new reader will see: replaced commits and failed writes."""
        version = self.version()
        stale = set(Folder(self.spark, self.path).names(_COMMIT_NAME_PATTERN)) - set(
            self._live(version)
        )
        return [
            f"{self.path}/{name}" for name in sorted(stale) if int(name[:10]) <= version
        ]

    def write_manifest(self) -> None:
        """Write a manifest of the current data files for tools that do not read commit markers."""
        root_dir = Folder(self.spark, self.path)
        files = [
            f"{file}\n"
            for name in self._live(self.version())
            for file in root_dir.find(f"{name}/{{*,*/*=*}}/part-*", rf"{name}/[^,}}]+")
        ]
        root_dir.write(MANIFEST, "".join(files).encode(), overwrite=True)

    def feeds(self, rows: DataFrame) -> bool:
        """Return whether any input file of ``rows`` is under this output's path."""
        output_uri = urlsplit(Folder(self.spark, self.path).uri)
        input_uris = map(urlsplit, rows.inputFiles())
        return any(
            f.netloc == output_uri.netloc and f.path.startswith(f"{output_uri.path}/")
            for f in input_uris
        )

    @contextmanager
    def commit(
        self,
        append: bool = False,
        version: int | None = None,
        compacted: Sequence[str] = (),
    ) -> Iterator[str]:
        """Yield a new directory to write to, and commit it if the block succeeds.

        An append retains earlier commits, except those ``compacted`` into this one.
        """
        base_version = self.version()
        new_version = base_version + 1 if version is None else version
        commit_name = f"{new_version:010d}-{uuid.uuid4().hex[:8]}"
        live_commits = self._live(base_version) if append else {}
        live_commits[commit_name] = 1 + sum(
            live_commits.pop(name) for name in compacted
        )
        yield f"{self.path}/{commit_name}"
        conflict_error = ConcurrentWriteError(
            f"{self.path} has moved on; version {new_version} is not published"
        )
        if new_version <= base_version or self.version() != base_version:
            raise conflict_error
        try:
            self._markers.publish(
                f"{new_version:010d}", json.dumps(live_commits).encode()
            )
        except FileExistsError:
            raise conflict_error from None
        self._last_read = (new_version, live_commits)
        log.info("published %s/%s", self.path, commit_name)

    def _live(self, version: int) -> dict[str, int]:
        """Map each commit in ``version``, oldest first, to the number of writes it contains."""
        cached_marker = self._last_read
        if cached_marker[0] != version:
            cached_marker = self._last_read = (
                version,
                json.loads(self._markers.read(f"{version:010d}")),
            )
        return dict(cached_marker[1])


class Table(VersionedOutput):
    """A versioned Parquet table, with optional side datasets committed atomically with its rows.

    ``fold_every`` enables tiered compaction: that many commits with the same write count are merged
    into one, so both the directories per read and the rewrites per row grow logarithmically. Side
    datasets are compacted too, except those in ``restates``, which every commit rewrites in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold_every: int | None = None,
        restates: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        if fold_every is not None and fold_every < 2:
            raise ValueError("a fold takes at least two commits")
        self.fold_every = fold_every
        self.restates = restates
        self._schemas: dict[str, StructType] = {}

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self.read_beside("rows")

    def read_beside(self, dataset: str) -> DataFrame:
        """Read the current contents of a side dataset."""
        paths = self.folders(dataset)
        return self._scan(dataset, paths[-1:] if dataset in self.restates else paths)

    def replace(self, rows: DataFrame, **side_datasets: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``."""
        with self.commit() as commit_dir:
            self._write({"rows": self._arrange(rows), **side_datasets}, commit_dir)

    def append(
        self, rows: DataFrame, version: int | None = None, **side_datasets: DataFrame
    ) -> None:
        """Append ``rows`` to the table."""
        datasets = {"rows": self._arrange(rows), **side_datasets}
        to_compact = self._due_for_folding()
        with self.commit(True, version, to_compact) as commit_dir:
            self._write(
                self._folded(datasets, to_compact) if to_compact else datasets,
                commit_dir,
            )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Apply the table's storage layout to new rows."""
        return rows

    def _merge(self, stored_df: DataFrame) -> DataFrame:
        """Prepare rows from several commits to be written as one compacted commit."""
        return stored_df.hint("rebalance")

    def _due_for_folding(self) -> list[str]:
        if not self.fold_every:
            return []
        write_counts, to_compact, tier_size = self._live(self.version()), [], 1
        while (
            len(
                tier := [
                    name for name in write_counts if write_counts[name] == tier_size
                ]
            )
            >= self.fold_every - 1
        ):
            to_compact, tier_size = to_compact + tier, tier_size * (len(tier) + 1)
        return to_compact

    def _folded(
        self, new_datasets: Mapping[str, DataFrame], commits: list[str]
    ) -> dict[str, DataFrame]:
        datasets = dict(new_datasets)
        for commit in commits:
            for name in Folder(self.spark, f"{self.path}/{commit}").names(r"\w+"):
                if name not in self.restates:
                    stored_df = self._scan(name, [f"{self.path}/{commit}/{name}"])
                    datasets[name] = (
                        datasets[name].unionByName(stored_df)
                        if name in datasets
                        else stored_df
                    )
        return {**datasets, "rows": self._merge(datasets["rows"])}

    def _scan(self, dataset: str, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read
        if dataset in self._schemas:
            reader = reader.schema(self._schemas[dataset])
        return reader.parquet(*paths)

    def _write(self, datasets: Mapping[str, DataFrame], commit_dir: str) -> None:
        for dataset, df in datasets.items():
            df.write.parquet(f"{commit_dir}/{dataset}")
        self._schemas.update({dataset: df.schema for dataset, df in datasets.items()})


class ClusteredTable(Table):
    """An appendable table clustered by key, so that key lookups avoid a full scan.

    Files are sorted by the key's hash slot. A lookup filters on the slots it needs, and Parquet
    statistics let the reader skip row groups and pages that contain none of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold_every: int = COMPACTION_THRESHOLD,
        restates: Sequence[str] = (),
    ):
        super().__init__(spark, path, fold_every, restates)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        return self._current(super().read()).drop("_slot", "_version")

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return current rows whose key is in ``lookup_df``, which must have the table's columns."""
        if not self.version():
            return lookup_df.limit(0)
        slots_df = lookup_df.agg(
            F.array_join(F.collect_set(self._slot()).cast("array<string>"), ",")
        )
        candidates_df = (
            super().read().filter(f"_slot IN ({slots_df.first()[0] or 'NULL'})")
        )
        keys_df = lookup_df.select(*self.keys).distinct()
        matched_df = null_safe_join(candidates_df, keys_df, self.keys, "left_semi")
        return self._current(matched_df).drop("_slot", "_version")

    def _current(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows that have not been superseded."""
        return stored_df

    def _slot(self) -> Column:
        return F.pmod(F.hash(*self.keys), NUM_HASH_SLOTS)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_slot", self._slot()).sortWithinPartitions("_slot")

    def _merge(self, stored_df: DataFrame) -> DataFrame:
        # Also partition by the row hash so that a skewed key can span several files.
        partitioned_df = self._current(stored_df).repartitionByRange(
            "_slot", F.hash(*stored_df.columns)
        )
        return partitioned_df.sortWithinPartitions("_slot").select(*stored_df.columns)


class KeyedTable(ClusteredTable):
    """A merge-on-read table: upserts append rows, and reads return the latest row per key."""

    def upsert(
        self, rows: DataFrame, version: int | None = None, **side_datasets: DataFrame
    ) -> None:
        """Insert or replace rows by key. ``rows`` must contain one row per key."""
        version = self.version() + 1 if version is None else version
        self.append(
            rows.withColumn("_version", F.lit(version).cast("long")),
            version,
            **side_datasets,
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return last_per_key(stored_df, self.keys, ["_version"])
