"""Atomic replacement of a set of tables, so readers see either the old set or the new one."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import SparkSession

from reelkin.sources import files


@dataclass(frozen=True)
class Slots:
    """A directory with two slots and numbered manifests. The latest identifies the active slot.

    A writer stages data in the inactive (``spare``) slot, then commits by creating a manifest file.
    """

    spark: SparkSession
    folder: str
    generation: int

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Slots":
        manifest_names = map(
            posixpath.basename, files.glob_paths(spark, f"{folder}/manifests/*.json")
        )
        generations = [int(name.removesuffix(".json")) for name in manifest_names]
        return cls(spark, folder, max(generations, default=0))

    @property
    def live(self) -> str:
        return f"{self.folder}/slot-{self.generation % 2}"

    @property
    def spare(self) -> str:
        return f"{self.folder}/slot-{1 - self.generation % 2}"

    def manifest(self) -> dict | None:
        """Return the active slot's manifest, or None if nothing has been committed."""
        if not self.generation:
            return None
        return files.read_json(self.spark, self._manifest_file(self.generation))

    def commit(self, manifest: dict) -> None:
        """Promote the inactive slot to active, then clear the previously active slot."""
        manifest_with_slot = {**manifest, "slot": posixpath.basename(self.spare)}
        files.create_json(
            self.spark, self._manifest_file(self.generation + 1), manifest_with_slot
        )
        Slots(self.spark, self.folder, self.generation + 1).empty_spare()

    def empty_spare(self) -> None:
        """Clear any tables in the inactive slot by overwriting it with an empty table."""
        if files.exists(self.spark, f"{self.spare}/*/*"):
            self.spark.range(0).write.parquet(self.spare, "overwrite")

    def _manifest_file(self, generation: int) -> str:
        return f"{self.folder}/manifests/{generation:08}.json"
