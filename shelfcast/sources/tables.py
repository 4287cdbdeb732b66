"""Versioned Parquet tables with atomic commits.

Every write goes to a new ``version=<n>`` subdirectory and is committed by publishing its manifest. The latest
manifest lists the subdirectories that make up the table. Nothing is overwritten or deleted, so readers get
snapshot isolation and a restarted job ignores uncommitted writes. Each table supports a single writer.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Mapping, Sequence
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.names import sql_column_list
from shelfcast.operators.keys import get_latest_per_key, split_by_bloom_filter
from shelfcast.sources import files
from shelfcast.sources.encoded import EncodedRows

VERSION = "version"
MANIFEST = "_manifest.json"
# Changed keys within these count and size limits are broadcast to avoid shuffling the table's base data.
BROADCAST_KEYS = 500_000
BROADCAST_KEY_BYTES = 32 << 20


def digest(*values: object) -> str:
    """Return a short hash of JSON-serializable values, used to fingerprint a table's inputs in its metadata."""
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()[:20]


class Table:
    """A versioned Parquet table with metadata (``notes``), such as the settings used to build it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest_manifest() is not None

    def notes(self) -> dict:
        """Return the table metadata, or an empty dict if the table does not exist yet."""
        return (self._newest_manifest() or {}).get("notes", {})

    def has_notes(self, **expected) -> bool:
        """Return whether the table metadata matches all the expected values."""
        metadata = self.notes()
        return all(
            metadata.get(name) == value
            for name, value in json.loads(json.dumps(expected)).items()
        )

    def annotate(self, **notes) -> Self:
        """Update the table metadata without changing the data."""
        manifest = self._manifest()
        schema = StructType.fromJson(manifest["schema"])
        return self._commit(
            self._next_version(), schema, manifest["parts"], manifest["notes"] | notes
        )

    def require_notes(self, **expected) -> None:
        """Raise ``ValueError`` if the table metadata conflicts with the expected values."""
        metadata = self.notes()
        for name, value in json.loads(json.dumps(expected)).items():
            if metadata.get(name, value) != value:
                raise ValueError(
                    f"{self.path} was made with other {name}; use a new output folder"
                )

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return [f"{self.path}/{part}" for part in self._manifest()["parts"]]

    def next_folder(self) -> str:
        """Return the directory that the next write will use."""
        return f"{self.path}/{self._next_version()}"

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        manifest = self._manifest()
        return self._scan(manifest, manifest["parts"]).drop(VERSION)

    def create(self, schema: str, **notes) -> Self:
        """Create or replace the table as an empty table with the given DDL schema."""
        return self._commit(self._next_version(), StructType.fromDDL(schema), [], notes)

    def write(self, rows: DataFrame, **notes) -> Self:
        """Replace the table contents with ``rows``."""
        version = self._next_version()
        self._save(rows, f"{self.path}/{version}")
        return self._commit(version, rows.schema, [version], notes)

    def append(self, rows: DataFrame, **notes) -> Self:
        """Append rows, creating the table if it does not exist."""
        manifest = self._newest_manifest() or {"parts": [], "notes": {}}
        version = self._next_version()
        self._save(rows, f"{self.path}/{version}")
        return self._commit(
            version,
            rows.schema,
            [*manifest["parts"], version],
            manifest["notes"] | notes,
        )

    def _save(self, rows: DataFrame, output_dir: str) -> None:
        rows.write.parquet(output_dir)

    def _scan(self, manifest: dict, parts: Sequence[str]) -> DataFrame:
        """Read the given parts in the manifest's column order, with the version column appended."""
        schema = StructType.fromJson(manifest["schema"]).add(VERSION, "integer")
        if not parts:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{part}" for part in parts)).to(
            schema.toNullable()
        )

    def _versions(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{VERSION}=")
        )

    def _next_version(self) -> str:
        return f"{VERSION}={max(self._versions(), default=0) + 1}"

    def _newest_manifest(self) -> dict | None:
        for version in reversed(self._versions()):
            path = f"{self.path}/{VERSION}={version}/{MANIFEST}"
            if files.exists(self.spark, path):
                return json.loads(files.read_bytes(self.spark, path))
        return None

    def _manifest(self) -> dict:
        manifest = self._newest_manifest()
        if manifest is None:
            raise FileNotFoundError(f"no finished table in {self.path}")
        return manifest

    def _commit(
        self, version: str, schema: StructType, parts: Sequence[str], notes: dict
    ) -> Self:
        manifest = {"schema": schema.jsonValue(), "parts": list(parts), "notes": notes}
        files.publish_bytes(
            self.spark,
            f"{self.path}/{version}/{MANIFEST}",
            json.dumps(manifest).encode(),
        )
        return self


class StoreTable(Table):
    """A table partitioned by store, so that each store can be read or replaced independently.

    Pass ``column`` to partition by a different column.
    """

    def __init__(self, spark: SparkSession, path: str, column: str = "store_id"):
        super().__init__(spark, path)
        self.column = column

    def stores(self) -> set[str]:
        """Return the stores that have committed data."""
        return {
            self._store_of(part)
            for part in (self._newest_manifest() or {}).get("parts", [])
        }

    def versions(self) -> dict[str, str]:
        """Map each store to a version string that identifies its current files."""
        store_versions: dict[str, str] = {}
        for part in self._manifest()["parts"]:
            store = self._store_of(part)
            store_versions[store] = (
                store_versions.get(store, "") + part.partition("/")[0]
            )
        return store_versions

    def stale(self, sources: Mapping[str, str]) -> list[str]:
        """Return the stores whose source version was added, changed or removed since their last ``refresh``."""
        recorded = self.notes().get("sources", {})
        return sorted(
            store
            for store in recorded.keys() | sources.keys()
            if recorded.get(store) != sources.get(store)
        )

    def refresh(
        self,
        stores: Collection[str],
        rows: DataFrame | EncodedRows,
        sources: Mapping[str, str],
        **notes,
    ) -> Self:
        """Replace the given stores' partitions and record their source versions from ``sources``."""
        retained = {
            store: version
            for store, version in self.notes().get("sources", {}).items()
            if store not in stores
        }
        updated = {store: sources[store] for store in stores if store in sources}
        return self.replace_stores(stores, rows, sources=retained | updated, **notes)

    def read(self, stores: Collection[str] | None = None) -> DataFrame:
        """Read the given stores, or all stores by default. Other partitions are neither listed nor opened."""
        manifest = self._manifest()
        parts = [
            part
            for part in manifest["parts"]
            if stores is None or self._store_of(part) in stores
        ]
        rows = self._scan(manifest, parts).drop(VERSION)
        # Spark reads an empty partition value back as null. Stored values are never null, so it is safe to restore.
        return (
            rows.fillna({self.column: ""}) if "" in map(self._store_of, parts) else rows
        )

    def write(self, rows: DataFrame | EncodedRows, **notes) -> Self:
        """Replace the table contents with ``rows``."""
        return self._write_beside([], rows, notes)

    def append(self, rows: DataFrame, **notes) -> Self:
        """Append rows, creating the table if it does not exist."""
        return self.replace_stores((), rows, **notes)

    def replace_stores(
        self, stores: Collection[str], rows: DataFrame | EncodedRows, **notes
    ) -> Self:
        """Put these rows in the place of the given stores' rows. All other files stay as they are."""
        manifest = self._newest_manifest() or {"parts": [], "notes": {}}
        retained_parts = [
            part for part in manifest["parts"] if self._store_of(part) not in stores
        ]
        return self._write_beside(retained_parts, rows, manifest["notes"] | notes)

    def _write_beside(
        self, retained_parts: Sequence[str], rows: DataFrame | EncodedRows, notes: dict
    ) -> Self:
        version = self._next_version()
        if isinstance(rows, EncodedRows):
            rows.save(f"{self.path}/{version}", self.column)
        else:
            rows.write.partitionBy(self.column).parquet(f"{self.path}/{version}")
        names = files.list_names(self.spark, f"{self.path}/{version}")
        new_parts = [
            f"{version}/{name}" for name in names if name.startswith(f"{self.column}=")
        ]
        return self._commit(version, rows.schema, [*retained_parts, *new_parts], notes)

    def _store_of(self, part: str) -> str:
        value = part.partition(f"/{self.column}=")[2]
        return "" if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)


def repartition_by_store(rows: DataFrame) -> DataFrame:
    """Repartition for a ``StoreTable`` write. Use when settings bound the rows per store, as with tree nodes."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "store_id"
    )


class UpsertTable(Table):
    """A merge-on-read table with one row per key, whose upserts write only the changed rows.

    Corrections are scattered across a long history, so copy-on-write would rewrite most of the table.
    Instead, each merge is stored as a change set that is applied to the base data at read time. Once there
    are more than ``max_change_sets``, they are compacted into a new base.

    With ``order`` columns, a row replaces an existing row only if its ordering value is greater, so merges
    are idempotent and can be applied in any order. Without them, the last write wins. Change sets are sorted
    by ``keys`` to enable data skipping for filters on the first key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        max_change_sets: int = 32,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.order = list(order)
        self.max_change_sets = max_change_sets

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        manifest = self._manifest()
        if len(manifest["parts"]) < 2:
            return self._scan(manifest, manifest["parts"]).drop(VERSION)
        merged, unshuffled = self._overlaid(manifest)
        return merged.unionByName(unshuffled)

    def merge(self, rows: DataFrame, within: str = "true") -> DataFrame:
        """Upsert ``rows`` and return those that were applied. Keys must be unique and non-null.

        ``within`` is a predicate on the keys that every input row must satisfy. It limits the scan of
        existing rows when ordering values are compared.
        """
        manifest = self._newest_manifest()
        if manifest is None:
            return self.write(rows.sortWithinPartitions(*self.keys)).read()
        schema = StructType.fromJson(manifest["schema"]).toNullable()
        changes = self._outranking(rows, within) if self.order else rows
        version = self._next_version()
        self._save(
            changes.to(schema).sortWithinPartitions(*self.keys),
            f"{self.path}/{version}",
        )
        upserted = self._scan(manifest, [version]).drop(VERSION)
        key_bytes = f"sum(octet_length(concat_ws('', {sql_column_list(self.keys)})))"
        stats = (
            upserted.selectExpr(
                "count(*) AS changed_rows", f"{key_bytes} AS changed_bytes"
            )
            .first()
            .asDict()
        )
        if stats["changed_rows"]:
            notes = manifest["notes"] | {
                name: manifest["notes"].get(name, 0) + delta
                for name, delta in stats.items()
            }
            self._commit(version, schema, [*manifest["parts"], version], notes)
            if len(manifest["parts"]) > self.max_change_sets:
                self.compact()
        return upserted

    def compact(self) -> Self:
        """Compact all change sets into a new base. This is a no-op if there are none.

        Most of the old base is copied in its existing order, as it is too highly compressed to sort in memory.
        """
        if len(self.folders()) < 2:
            return self
        notes = self.notes() | {"changed_rows": 0, "changed_bytes": 0}
        merged, unshuffled = self._overlaid(self._manifest())
        return self.write(
            merged.sortWithinPartitions(*self.keys).unionByName(unshuffled), **notes
        )

    def _overlaid(self, manifest: dict) -> tuple[DataFrame, DataFrame]:
        """Return the snapshot as two DataFrames: changes plus any shuffled base rows, and unshuffled base rows."""
        base = self._scan(manifest, manifest["parts"][:1]).drop(VERSION)
        change_sets = manifest["parts"][1:]
        notes = manifest["notes"]
        changes = self._scan(manifest, change_sets)
        changed_keys = changes.select(*self.keys)
        latest = (
            get_latest_per_key(changes, self.keys, [VERSION])
            if len(change_sets) > 1
            else changes
        ).drop(VERSION)
        if (
            notes["changed_rows"] <= BROADCAST_KEYS
            and notes.get("changed_bytes", 0) <= BROADCAST_KEY_BYTES
        ):
            return latest, base.join(
                changed_keys.hint("broadcast"), self.keys, "left_anti"
            )
        # Keys above the base's maximum, such as new days, are pure inserts and would only saturate the Bloom filter.
        update_keys = changed_keys.filter(
            F.col(self.keys[0]) <= base.select(F.max(self.keys[0])).scalar()
        )
        candidates, unmatched = split_by_bloom_filter(
            base, update_keys, notes["changed_rows"]
        )
        return (
            latest.unionByName(
                candidates.join(update_keys.hint("merge"), self.keys, "left_anti")
            ),
            unmatched,
        )

    def _outranking(self, rows: DataFrame, within: str) -> DataFrame:
        """Return the rows whose key is new or whose ordering value exceeds every stored one for that key.

        Superseded rows have lower ordering values, so the stored rows need no deduplication first.
        """
        manifest = self._manifest()
        rank = f"struct({sql_column_list(self.order)})"
        existing = (
            self._scan(manifest, manifest["parts"])
            .filter(within)
            .filter(F.col(self.order[-1]).isNotNull())
        )
        existing = existing.selectExpr(
            *(f"{key} AS saved_{key}" for key in self.keys), f"{rank} AS saved_rank"
        )
        key_condition = " AND ".join(f"{key} = saved_{key}" for key in self.keys)
        return rows.join(
            existing.hint("merge"),
            F.expr(f"{key_condition} AND saved_rank >= {rank}"),
            "left_anti",
        )
