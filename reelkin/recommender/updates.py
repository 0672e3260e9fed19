"""Incremental updates to a saved model that do not require the original training log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ranking import top_k_per_group
from reelkin.recommender.features import term_frequencies
from reelkin.recommender.matrix import explode_baskets, build_matrix_cells
from reelkin.recommender.model import Model
from reelkin.recommender.store import fit_and_save, load_for_update
from reelkin.sources.scratch import materialize


def merge_watches(folder: str, watches: DataFrame, batch: str) -> Model:
    """Merge new watches into the saved model. The result is equivalent to a full retrain.

    The merge is idempotent: the ``batch`` name is committed with the model, and batches that have
    already been merged are skipped.
    """
    model = load_for_update(watches.sparkSession, folder)
    if batch in model.batches:
        return model
    new_cells = materialize(build_matrix_cells(watches))
    cells = _union_and_sum(model.matrix.cells, new_cells, "weight")
    tf = _union_and_sum(
        model.features.drop("weight"),
        term_frequencies(new_cells, model.feature_count),
        "tf",
    )
    return _refit(
        model, cells, tf, folder, batches=(*model.batches, batch), changes=model.changes
    )


def replace_baskets(folder: str, changes: DataFrame) -> Model:
    """Upsert each user's latest basket from a change feed, deleting the user if it is empty.

    The timestamp and ID of each user's latest change are saved with the model, so stale changes in
    later feeds are ignored. These records are keyed by a hash of the user ID and are the only data
    retained for a deleted user. Timestamp ties are broken by the highest ``change_id``.
    """
    model = load_for_update(changes.sparkSession, folder)
    valid_changes = changes.filter(F.col("user_id").isNotNull())
    all_changes = valid_changes.withColumn(
        "user_digest", F.sha2(F.col("user_id").cast("string"), 256)
    )
    if model.changes is not None:
        all_changes = all_changes.unionByName(model.changes, allowMissingColumns=True)
    # Already applied changes have a null user_id, so sorting nulls first deduplicates redeliveries.
    latest_first = [
        F.desc("changed_at"),
        F.desc("change_id"),
        F.asc_nulls_first("user_id"),
    ]
    latest_changes = materialize(
        top_k_per_group(all_changes, ["user_digest"], latest_first, 1)
    )
    new_changes = latest_changes.filter(F.col("user_id").isNotNull())
    new_cells = build_matrix_cells(explode_baskets(new_changes, "user_id"))

    def replace_user_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return existing_df.join(new_changes, "user_id", "left_anti").unionByName(new_df)

    cells = replace_user_rows(model.matrix.cells, new_cells)
    tf = replace_user_rows(
        model.features.drop("weight"), term_frequencies(new_cells, model.feature_count)
    )
    return _refit(
        model, cells, tf, folder, batches=model.batches, changes=latest_changes
    )


def _union_and_sum(
    existing_df: DataFrame, new_df: DataFrame, value_col: str
) -> DataFrame:
    key_cols = [name for name in existing_df.columns if name != value_col]
    return (
        existing_df.unionByName(new_df)
        .groupBy(key_cols)
        .agg(F.sum(value_col).alias(value_col))
    )


def _refit(
    model: Model, cells: DataFrame, tf: DataFrame, folder: str, **history
) -> Model:
    return fit_and_save(
        cells, folder, model.feature_count, bool(model.prepared), tf, **history
    )
