"""Idempotent upserts and deletes on partitioned Parquet, safe to retry after a failure."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.sources import files
from reelkin.sources.scratch import materialize_with_metrics

# Number of readable versions. Each has a commit marker and at most one directory per shard.
_RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class KeyedTable:
    """A versioned copy-on-write table whose updates read and rewrite only the affected shards.

    A row's shard is determined by a hash of the key columns in ``shard_by`` and by ``period``, a
    SQL expression over key columns. The number of hash buckets is fixed at the shuffle partition
    count when version 0 is written.

    Each affected shard is merged with its changes and rewritten in full to an unused slot
    directory. A version is committed only when its marker references those directories. It depends
    only on earlier versions, so rewriting it is idempotent. The last three versions are readable.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    shard_by: Sequence[str] = ()
    period: str = "0"

    def next_version(self) -> int:
        """Return the next version number to write."""
        return 1 + max(self._markers(), default=-1)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``.

        ``matching`` filters the result by key columns and must include those that define the shard.
        """
        df = self._stored(before, matching)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return df.select(self._columns)

    def read_around(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read all rows from the shards that the rows of ``df`` map to."""
        return self._stored(before, df)

    def look_up(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Left join ``df`` to the table on the full key. Unmatched keys get null values."""
        key_cols = list(self.key)
        return df.join(
            self.read(before, matching=df.select(key_cols)), key_cols, "left"
        )

    def upsert(self, version: int, df: DataFrame) -> None:
        """Insert new rows and update existing rows with matching keys."""
        self._write(version, df.select(*self._columns, F.lit(False).alias("_deleted")))

    def replace(self, version: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the existing rows ``old_df`` with ``new_df``, applying only the differences."""

        def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
            return df.select(*self.key, F.struct(*self._columns).alias(name))

        joined = pack_as_struct(old_df, "old").join(
            pack_as_struct(new_df, "new"), list(self.key), "full"
        )
        changes = joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
            F.coalesce("new", "old").alias("row"),
            F.col("new").isNull().alias("_deleted"),
        )
        self._write(version, changes.select("row.*", "_deleted"))

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _markers(self) -> dict[int, dict]:
        paths = files.glob_paths(self.spark, f"{self.folder}/_version-*.json")
        markers = [files.read_json(self.spark, path) for path in paths]
        if any("slots" not in marker for marker in markers):
            raise ValueError(
                f"{self.folder} is stored as deltas and has to be built again"
            )
        return {marker["version"]: marker for marker in markers}

    def _shard(self, bucket_count: int) -> Column:
        key_hash = F.xxhash64(
            F.lit(0), *[F.col(name).cast("long") for name in self.shard_by]
        )
        return F.concat_ws(
            "_", F.expr(self.period), F.pmod(key_hash, F.lit(bucket_count))
        ).alias("shard")

    def _stored(self, before: int | None, keys_df: DataFrame | None) -> DataFrame:
        markers = {-1: {"slots": {}}} | self._markers()
        marker = markers[max(markers) if before is None else before - 1]
        shards = marker["slots"]
        if shards and keys_df is not None:
            shards = keys_df.agg(F.collect_set(self._shard(marker["hashes"]))).first()[
                0
            ]
        return self._scan(marker["slots"], shards)

    def _scan(self, slots: dict[str, int], shards: Iterable[str]) -> DataFrame:
        """Read all rows from the given shards."""
        shard_names = slots.keys() & shards
        paths = [
            f"{self.folder}/shard={name}/slot={slots[name]}" for name in shard_names
        ]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _write(self, version: int, changes: DataFrame) -> None:
        markers = self._markers()
        expected_version = 1 + max(markers, default=-1)
        if version not in (expected_version - 1, expected_version):
            raise ValueError(
                f"{self.folder} expects version {expected_version}, not {version}"
            )
        partition_count = int(
            changes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        marker = (
            markers[version - 1]
            if version
            else {"hashes": partition_count, "slots": {}}
        )
        slots, shard = marker["slots"], self._shard(marker["hashes"])
        changes, metrics = materialize_with_metrics(
            changes.to(StructType.fromDDL(f"{self.schema}, _deleted boolean")),
            touched=F.collect_set(shard),
            filled=F.collect_set(F.when(~F.col("_deleted"), shard)),
        )
        affected_shards, nonempty_shards = (
            set(metrics[name] or []) for name in ("touched", "filled")
        )
        if delete_only_shards := affected_shards - nonempty_shards:
            remaining_df = self._unchanged(
                self._scan(slots, delete_only_shards), changes
            )
            nonempty_shards.update(remaining_df.agg(F.collect_set(shard)).first()[0])
        retained_markers = [
            markers[n] for n in markers if version - _RETAINED_VERSIONS < n < version
        ]
        new_slots = {
            name: _find_unused_slot(name, retained_markers) for name in nonempty_shards
        }
        if new_slots:
            upserts_df = changes.filter(~F.col("_deleted")).drop("_deleted")
            unchanged_df = self._unchanged(self._scan(slots, nonempty_shards), changes)
            merged_df = unchanged_df.unionByName(
                upserts_df.dropDuplicates(list(self.key))
            )
            slot_map = F.str_to_map(
                F.lit(",".join(f"{name}:{slot}" for name, slot in new_slots.items()))
            )
            output_df = merged_df.select("*", shard, slot_map[shard].alias("slot"))
            writer = output_df.hint("rebalance", "shard").write.partitionBy(
                "shard", "slot"
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.folder, "overwrite"
            )
        slots = {
            name: slot for name, slot in slots.items() if name not in affected_shards
        } | new_slots
        marker_file = f"{self.folder}/_version-{version % _RETAINED_VERSIONS}.json"
        files.replace_json(
            self.spark, marker_file, marker | {"version": version, "slots": slots}
        )

    def _unchanged(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Return existing rows whose keys are not in ``changes``, using a null-safe anti join."""
        join_condition = [
            F.col(f"stored.{name}").eqNullSafe(F.col(f"changes.{name}"))
            for name in self.key
        ]
        return existing_df.alias("stored").join(
            changes.alias("changes"), join_condition, "left_anti"
        )


def _find_unused_slot(shard: str, markers: Iterable[dict]) -> int:
    """Return the shard's lowest slot number that none of the markers references."""
    return min(
        set(range(_RETAINED_VERSIONS))
        - {marker["slots"].get(shard) for marker in markers}
    )
