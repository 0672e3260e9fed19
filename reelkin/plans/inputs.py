"""Input tables of a data directory and the derived datasets shared by many queries."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions.hashing import DEFAULT_FEATURE_COUNT
from reelkin.operators.vectors import Vectors
from reelkin.recommender.features import Idf, fit_features, term_frequencies
from reelkin.recommender.matrix import (
    WatchedMatrix,
    build_matrix_cells,
    watches_to_entries,
)
from reelkin.recommender.model import Model
from reelkin.recommender.store import fit_and_save
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_table
from reelkin.sources.text_log import write_lines

# Split timestamp for queries that compare an earlier period of the log with a later one.
CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def requested_users(self) -> DataFrame:
        return self.table("rec_requests").select("user_id").distinct()

    def cells(self) -> DataFrame:
        return build_matrix_cells(self.table("watches"))

    def matrix(self) -> WatchedMatrix:
        return WatchedMatrix.from_cells(self.cells())

    def term_frequencies(self) -> DataFrame:
        return term_frequencies(watches_to_entries(self.table("watches")))

    def features(self) -> tuple[Idf, DataFrame]:
        """Compute the IDF and features directly from watches, for queries that need no matrix."""
        return fit_features(self.term_frequencies(), DEFAULT_FEATURE_COUNT)

    def user_vectors(self) -> Vectors:
        idf, features_df = self.features()
        return idf.unit_vectors(features_df)

    def model(self) -> Model:
        return Model.train(self.table("watches"))

    def model_folder(self, for_scoring: bool = True) -> str:
        """Train a model on all watches, save it to a new scratch directory and return the path."""
        model_dir = new_scratch_path(self.spark, "model")
        fit_and_save(self.cells(), model_dir, for_scoring=for_scoring)
        return model_dir

    def log_folder(self) -> str:
        """Write ``watch_lines`` as headerless text files to a new directory and return the path."""
        log_dir = new_scratch_path(self.spark, "log")
        write_lines(self.table("watch_lines"), log_dir)
        return log_dir
