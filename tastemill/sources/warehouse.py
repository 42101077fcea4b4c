"""Output tables with atomic commits, so readers never see a partial write.

Every write goes to a new folder, which is committed by a small versioned manifest only after Spark has
finished writing it. A job that fails midway therefore leaves the table unchanged, and a job can overwrite
the table it is reading. Superseded folders stay on disk for readers that are still using them.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.sources.folders import (
    create_file_atomically,
    exists,
    get_folder_size,
    get_qualified_uri,
    move,
    make_unique_path,
    read_last_match,
    read_folders,
)
from tastemill.sources.scratch import get_shared_folder

# Maximum number of live data folders per table; exceeding it triggers compaction.
MAX_PIECES = 16

APP_PARTITION_COLUMNS = ("appid",)

Reducer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: its live folders, the folders it replaced, and the tag of its last write."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    live: Sequence[str] = ()
    replaced: Sequence[str] = ()
    tag: str | None = None


@dataclass(frozen=True)
class Table:
    """A versioned table stored in a folder. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one at version 0 if nothing has been committed."""
        manifest_json = read_last_match(self.spark, f"{self.path}/_manifests/*.json")
        return Manifest(**json.loads(manifest_json)) if manifest_json else Manifest()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.manifest().version > 0

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(self.manifest())

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot, read back from storage."""
        new_folder = self._write(df)
        current = self.manifest()
        return self._switch(
            Manifest(
                current.version + 1,
                df.schema.jsonValue(),
                [new_folder],
                current.live,
                tag,
            )
        )

    def append(
        self, df: DataFrame, tag: str | None = None, reducer: Reducer = lambda df: df
    ) -> DataFrame:
        """Append ``df`` and return the full table. Retrying the last write with the same tag is a no-op.

        When the table exceeds ``MAX_PIECES`` folders, the newest are compacted into one using ``reducer``.
        """
        current = self.manifest()
        if tag is not None and tag == current.tag:
            return self._scan(current)
        updated = Manifest(
            current.version + 1,
            df.schema.jsonValue(),
            [*current.live, self._write(df)],
            tag=tag,
        )
        snapshot_df = self._switch(updated)
        return (
            self._compact(updated, reducer)
            if len(updated.live) > MAX_PIECES
            else snapshot_df
        )

    def append_missing(self, df: DataFrame, key: str) -> DataFrame:
        """Append only the rows whose unique ``key`` is not yet in the table, so reruns are idempotent."""
        return self.append(
            df.join(self.read().select(key), key, "left_anti") if self.exists() else df
        )

    def _compact(self, current: Manifest, reducer: Reducer) -> DataFrame:
        """Compact the newest folders, skipping older ones larger than all newer data to limit write amplification."""
        sizes = [
            get_folder_size(self.spark, f"{self.path}/{name}") for name in current.live
        ]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        retained = current.live[:start]
        to_compact = current.live[start:]
        new_folder = self._write(reducer(self._scan(replace(current, live=to_compact))))
        return self._switch(
            replace(
                current,
                version=current.version + 1,
                live=[*retained, new_folder],
                replaced=to_compact,
            )
        )

    def _write(self, df: DataFrame) -> str:
        folder = make_unique_path(self.path, "write=w")
        df.write.format(self.file_format).partitionBy(*self.partition_by).save(folder)
        return folder.rpartition("/")[2]

    def _switch(self, manifest: Manifest) -> DataFrame:
        create_file_atomically(
            self.spark,
            f"{self.path}/_manifests/{manifest.version:012d}.json",
            json.dumps(asdict(manifest)),
        )
        return self._scan(manifest)

    def _scan(self, manifest: Manifest) -> DataFrame:
        if not manifest.live:
            raise FileNotFoundError(f"no complete write in {self.path}")
        schema = StructType.fromJson(manifest.schema)
        folders = [f"{self.path}/{name}" for name in manifest.live]
        df = read_folders(
            self.spark, folders, self.file_format, schema, basePath=self.path
        )
        return df.selectExpr(
            *("`{}`".format(name.replace("`", "``")) for name in schema.names)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the size of the change rather than the table.

    ``fold`` reduces rows to one per key and must be commutative and associative, like a maximum
    or a sum. Changes are appended, then merged with the stored rows at read time.
    """

    table: Table
    fold: Reducer

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return one row per key. If given, ``keys`` holds a subset of the key columns to filter on before merging."""
        df = (
            self.table.read()
            if keys is None
            else self.table.read().join(keys, keys.columns, "left_semi")
        )
        return self.fold(df) if len(self.table.manifest().live) > 1 else df

    def merge(self, changes: DataFrame, tag: str | None = None) -> None:
        """Upsert ``changes``. Retrying the last merge with the same tag is a no-op."""
        self.table.append(self.fold(changes), tag, self.fold)


class Warehouse:
    """The root folder for a job's output tables. Defaults to a new folder under the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or make_unique_path(get_shared_folder(spark), "warehouse-")

    def table(
        self, name: str, partition_by: Sequence[str] = (), file_format: str = "parquet"
    ) -> Table:
        """Return a handle to the table ``name``, which may not exist yet."""
        return Table(self.spark, f"{self.folder}/{name}", partition_by, file_format)

    def export(
        self, name: str, df: DataFrame, partition_by: Sequence[str], file_format: str
    ) -> DataFrame:
        """Overwrite the plain folder ``name`` with ``df``, for readers without manifest support, and read it back.

        The output is staged and moved into place once complete. The previous export is kept under ``_exports``.
        """
        path = f"{self.folder}/{name}"
        staging_path = make_unique_path(f"{self.folder}/_exports", f"{name}-")
        df.write.format(file_format).partitionBy(*partition_by).save(staging_path)
        if exists(self.spark, path):
            move(self.spark, path, f"{staging_path}-previous")
        move(self.spark, staging_path, path)
        return read_folders(self.spark, [path], file_format, df.schema).select(
            df.columns
        )

    def origin(self) -> str | None:
        """Return the upstream data folder that this warehouse falls back to, if any."""
        origin_json = read_last_match(self.spark, f"{self.folder}/_origin/*.json")
        return origin_json and json.loads(origin_json)["folder"]

    def build_on(self, data_dir: str) -> None:
        """Register ``data_dir`` as the fallback for missing tables, so this warehouse can serve as a data folder."""
        if (
            get_qualified_uri(self.spark, data_dir)
            != get_qualified_uri(self.spark, self.folder)
            and data_dir != self.origin()
        ):
            previous_json = read_last_match(self.spark, f"{self.folder}/_origin/*.json")
            version = json.loads(previous_json)["version"] + 1 if previous_json else 1
            origin_json = json.dumps({"version": version, "folder": data_dir})
            create_file_atomically(
                self.spark, f"{self.folder}/_origin/{version:012d}.json", origin_json
            )
