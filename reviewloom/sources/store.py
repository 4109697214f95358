"""Publish related Parquet tables atomically, so that readers never see a job's partial output.

Tables are plain Parquet directories written by Spark. Once all writes complete, a small JSON
manifest under ``versions/`` lists the directories in the new version. If a job stops before the
commit, the previous version remains current. Nothing is ever overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewloom.sources import filesystem
from reviewloom.sources.scratch import write_and_reopen

# Upserts are stored separately and merged on read. Beyond this limit, the table is compacted.
MAX_PENDING_UPSERTS = 16

# Tiered compaction factor: this many appended directories are merged into one at each level.
MERGED_APPENDS = 16

_UPSERT_NUMBER = "upsert_number"


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in a store version."""


class Store:
    """A snapshot of the tables at ``location`` as of a given version (the latest by default)."""

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        if version is None:
            manifest_path = filesystem.last_glob_match(
                spark, f"{self.location}/versions/*.json"
            )
        else:
            manifest_path = self._listing_path(version)
        manifest = (
            json.loads(filesystem.read_text(spark, manifest_path))
            if manifest_path
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.properties: dict = manifest.get("properties", {})
        self.tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table, merging any pending upserts."""
        if name not in self:
            raise MissingTableError(
                f"No table {name!r} has been published at {self.location}."
            )
        table = self.tables[name]
        base = self.spark.read.schema(_parse_schema(table)).parquet(
            *self._paths(table["folders"])
        )
        if not table["upserts"]:
            return base
        latest_window = Window.partitionBy(*table["keys"]).orderBy(
            F.desc(_UPSERT_NUMBER)
        )
        upserts = (
            self.spark.read.schema(_parse_schema(table).add(_UPSERT_NUMBER, "integer"))
            .parquet(*self._paths(table["upserts"]))
            .withColumn(_UPSERT_NUMBER, F.row_number().over(latest_window))
            .filter(F.col(_UPSERT_NUMBER) == 1)
            .drop(_UPSERT_NUMBER)
        )
        return upserts.unionByName(base.join(upserts, table["keys"], "left_anti"))

    def stream(self, name: str) -> DataFrame:
        """Stream a table with no pending upserts, delivering all rows in the first micro-batch."""
        reader = self.spark.readStream.schema(self.read(name).schema)
        if self.tables[name]["upserts"]:
            raise ValueError(
                f"The table {name!r} has upserts, which a stream cannot merge."
            )
        folders = ",".join(self.tables[name]["folders"])
        return reader.parquet(f"{self.location}/{{{folders}}}")

    @contextmanager
    def next_version(self, **properties) -> Iterator["Draft"]:
        """Yield a draft version, then commit its tables and ``properties`` on successful exit.

        Raises ``FileExistsError`` if a concurrent writer has committed a version first.
        """
        draft = Draft(self)
        yield draft
        manifest = {
            "version": draft.version,
            "properties": {**draft.properties, **properties},
            "tables": draft.tables,
        }
        filesystem.create_text_atomically(
            self.spark, self._listing_path(draft.version), json.dumps(manifest)
        )
        self.version, self.properties, self.tables = manifest.values()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a single table in a new version and return the written rows."""
        with self.next_version() as draft:
            return draft.replace(name, df)

    def _listing_path(self, version: int) -> str:
        return f"{self.location}/versions/{version:010d}.json"

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.location}/{folder}" for folder in folders]


class Draft(Store):
    """An uncommitted version. It reads its own writes, which other readers cannot see yet."""

    def __init__(self, previous: Store):
        self.spark = previous.spark
        self.location = previous.location
        self.version = previous.version + 1
        self.properties = dict(previous.properties)
        self.tables = dict(previous.tables)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and return the written rows."""
        folder, written = self._write(name, df)
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": [folder],
            "upserts": [],
        }
        return written

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the written rows."""
        if name not in self:
            return self.replace(name, df)
        table = self.tables[name]
        folder, written = self._write(name, df.select(_parse_schema(table).names))
        folders = [*table["folders"], folder]
        append_count = tier_count = table.get("appends", 0) + 1
        while tier_count % MERGED_APPENDS == 0:
            paths = self._paths(folders[-MERGED_APPENDS:])
            compacted, _ = self._write(
                name, self.spark.read.schema(_parse_schema(table)).parquet(*paths)
            )
            folders[-MERGED_APPENDS:], tier_count = [
                compacted
            ], tier_count // MERGED_APPENDS
        self.tables[name] = {**table, "folders": folders, "appends": append_count}
        return written

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df`` on ``keys``, which must be unique and non-null; return the written rows."""
        if name not in self:
            return self.replace(name, df)
        table = self.tables[name]
        upsert_number = F.lit(len(table["upserts"])).alias(_UPSERT_NUMBER)
        folder, written = self._write(
            name, df.select(*_parse_schema(table).names, upsert_number)
        )
        self.tables[name] = {
            **table,
            "keys": list(keys),
            "upserts": [*table["upserts"], folder],
        }
        if len(table["upserts"]) >= MAX_PENDING_UPSERTS:
            self.replace(name, self.read(name))
        return written.drop(_UPSERT_NUMBER)

    def _write(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        folder = f"{name}/v{self.version}-{uuid.uuid4().hex[:12]}"
        return folder, write_and_reopen(df, f"{self.location}/{folder}")


def _parse_schema(table: dict) -> StructType:
    return StructType.fromJson(table["schema"])
