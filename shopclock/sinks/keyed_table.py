"""A merge-on-read Parquet table with atomic, idempotent upserts.

Each commit writes only its input rows to a new directory, so its cost scales with the change rather than
the table. Readers merge the rows for each key using the table's :class:`MergeRule`. A commit becomes visible
once Spark writes its ``_SUCCESS`` marker; until then readers see the previous snapshot. As directories
accumulate, the most recent are compacted into one. A large directory is only rewritten once later changes
reach a significant fraction of its size. Only one job may write to a table at a time.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, collect_set, concat_ws, expr, lit, pmod
from pyspark.sql.types import StructType

from shopclock.operators.joins import semi_join, bloom_semi_join
from shopclock.sinks.folders import list_completed_dirs, get_dir_size_bytes, remove_dir
from shopclock.sinks.parquet_tables import read_parquet_dirs, write_folder

# The version of a table's initial load. Later commits are numbered from 1.
INITIAL_VERSION = 0

MAX_COMMIT_DIRS = 16
# A directory is compacted once the newer directories together reach this fraction of its size.
COMPACTION_RATIO = 0.25

# Large directories are clustered by key hash, in small row groups that a lookup can skip.
NUM_BUCKETS = 1 << 16
ROW_GROUP_BYTES = 2 << 20


@dataclass(frozen=True)
class MergeRule:
    """Defines how the rows committed for a key are merged into one row.

    Attributes:
        keys: The key columns. Null is a valid key value.
        best_first: A SQL ordering that sorts the row to keep first. Defaults to the latest commit first.
        totals: The aggregate (``sum``, ``min`` or ``max``) per non-key column, used instead of keeping one row.
        exists: A SQL predicate. A merged row that fails it is kept as a tombstone to handle late-arriving data.
    """

    keys: Sequence[str]
    best_first: str = "_version DESC"
    totals: Mapping[str, str] = field(default_factory=dict)
    exists: str = "true"

    def merge(self, df: DataFrame) -> DataFrame:
        if self.totals:
            agg_exprs = (
                call_function(agg_func, name).alias(name)
                for name, agg_func in self.totals.items()
            )
            return df.groupBy(*self.keys).agg(*agg_exprs)
        row_number = expr(
            f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.best_first})"
        )
        return (
            df.withColumn("_position", row_number)
            .filter("_position = 1")
            .drop("_position")
        )


class _Folder(NamedTuple):
    """A directory holding the merged commits from version ``first`` to ``last``, inclusive."""

    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> "_Folder":
        return cls(*map(int, name.split("-")))

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"


class KeyedTable:
    """A snapshot of the table at ``path`` as of construction, plus the commits made through this instance."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        rule: MergeRule,
        max_folders: int = MAX_COMMIT_DIRS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.rule = rule
        self._max_folders = max_folders
        data_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._columns = data_schema.fieldNames()
        rule_metadata = {"rule": json.dumps(asdict(rule))}
        self._schema = data_schema.add("_bucket", "integer").add(
            "_version", "long", metadata=rule_metadata
        )
        self._folders = [
            _Folder.named(name) for name in list_completed_dirs(spark, path)
        ]
        self._written: set[_Folder] = set()

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open the existing table at ``path``, loading its schema and merge rule from the Parquet metadata."""
        active_dirs = _get_active_dirs(
            [_Folder.named(name) for name in list_completed_dirs(spark, path)]
        )
        if not active_dirs:
            raise FileNotFoundError(f"{path} has no finished commit")
        *data_fields, _, version_field = spark.read.parquet(
            f"{path}/{active_dirs[-1]}"
        ).schema
        return cls(
            spark,
            path,
            StructType(data_fields),
            MergeRule(**json.loads(version_field.metadata["rule"])),
        )

    def version(self) -> int:
        """Return the latest committed version, or ``INITIAL_VERSION - 1`` if there is none."""
        return max(
            (folder.last for folder in self._folders), default=INITIAL_VERSION - 1
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest completed commit."""
        active_dirs = _get_active_dirs(self._folders)
        df = self._read(active_dirs)
        return (
            (self.rule.merge(df) if active_dirs[1:] else df)
            .filter(self.rule.exists)
            .select(self._columns)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows, including tombstones, whose keys are in ``keys_df``, which should be cheap to recompute.

        The scan skips row groups with no matching bucket, and a bounded-size Bloom filter drops other keys
        before any shuffle.
        """
        if not self._folders:
            return self.read()
        buckets = keys_df.agg(
            concat_ws(",", collect_set(self._bucket()).cast("array<string>"))
        ).first()[0]
        candidates = self._read(_get_active_dirs(self._folders)).filter(
            f"_bucket IN ({buckets or -1})"
        )
        merged = self.rule.merge(bloom_semi_join(candidates, keys_df, self.rule.keys))
        return semi_join(merged, keys_df, self.rule.keys).select(self._columns)

    def committed_after(self, version: int) -> DataFrame:
        """Return the unmerged rows committed after ``version``, for a derived table refreshed after each commit."""
        commits = [_Folder(v, v) for v in range(version + 1, self.version() + 1)]
        return self._read(commits).select(self._columns)

    def commit(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as ``version``. This is a no-op if the table has already reached that version.

        Columns are matched by name, and missing ones are null. The first commit must have one row per key.
        """
        if version <= self.version():
            return
        self._write(_Folder(version, version), df, clustered=version == INITIAL_VERSION)
        if len(active_dirs := _get_active_dirs(self._folders)) > self._max_folders:
            # In-flight readers may still need the directories compacted now, so the next compaction deletes those.
            for folder in self._written.difference(active_dirs):
                remove_dir(self.spark, f"{self.path}/{folder}")
                self._written.remove(folder)
                self._folders.remove(folder)
            self._compact(active_dirs)

    def superseded_paths(self) -> list[str]:
        """List the directories new readers don't need. A run deletes only its own; expire older ones separately."""
        return [
            f"{self.path}/{folder}"
            for folder in sorted(
                set(self._folders).difference(_get_active_dirs(self._folders))
            )
        ]

    def _compact(self, active_dirs: list[_Folder]) -> None:
        sizes = [
            get_dir_size_bytes(self.spark, f"{self.path}/{folder}")
            for folder in active_dirs
        ]
        start = next(
            (
                i
                for i, size in enumerate(sizes)
                if sum(sizes[i + 1 :]) >= COMPACTION_RATIO * size
            ),
            -2,
        )
        merged = self.rule.merge(self._read(active_dirs[start:]))
        self._write(
            _Folder(active_dirs[start].first, active_dirs[-1].last),
            merged,
            clustered=True,
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.rule.keys), lit(NUM_BUCKETS))

    def _read(self, folders: Sequence[_Folder]) -> DataFrame:
        return read_parquet_dirs(
            self.spark, [f"{self.path}/{folder}" for folder in folders], self._schema
        )

    def _write(self, folder: _Folder, df: DataFrame, clustered: bool) -> None:
        df = df.withColumns(
            {"_bucket": self._bucket(), "_version": lit(folder.last)}
        ).to(self._schema)
        if clustered:
            df = df.repartition("_bucket").sortWithinPartitions("_bucket")
        write_folder(
            df, f"{self.path}/{folder}", options={"parquet.block.size": ROW_GROUP_BYTES}
        )
        self._folders.append(folder)
        self._written.add(folder)


def _get_active_dirs(folders: Sequence[_Folder]) -> list[_Folder]:
    """Return the directories whose version range is not contained in another's, oldest first."""
    active_dirs: list[_Folder] = []
    for folder in sorted(folders, key=lambda folder: (folder.first, -folder.last)):
        if not active_dirs or folder.last > active_dirs[-1].last:
            active_dirs.append(folder)
    return active_dirs
