"""Tests for saving, replacing and updating models and publishing recommendations, including crash recovery."""

import shutil
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from itertools import count

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelkin.recommender import publishing, scoring
from reelkin.recommender.features import read_features, write_features
from reelkin.recommender.inspection import validate_model
from reelkin.recommender.matrix import baskets_from_rows, read_matrix, write_matrix
from reelkin.recommender.model import Model
from reelkin.recommender.store import (
    ARTIFACT_SCHEMAS,
    ModelError,
    load_model,
    save_model,
)
from reelkin.recommender.updates import merge_watches, replace_baskets
from reelkin.sources import files
from tests.datasets import START, to_arrow_table
from tests.helpers import collect_sorted_rows, make_watches_df

OLD_BASKETS = {1: [1, 2], 2: [2, 3, 3], 3: [1, 3], 4: [4, 1], 666: [4, 5]}
NEW_BASKETS = {1: [2, 7], 5: [7, 8], 6: [8, 9]}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at_commit(number: int):
    """Crash the job at the n-th crash point, counting one before and one after each JSON file creation."""
    crash_points = count(1)
    original_create_json = files.create_json

    def create_json_or_crash(*args):
        if next(crash_points) == number:
            raise SimulatedCrash
        original_create_json(*args)
        if next(crash_points) == number:
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "create_json", create_json_or_crash)
        yield


def content(model: Model) -> list:
    return [
        collect_sorted_rows(table)
        for table in (model.matrix.cells, model.idf.buckets, model.features)
    ]


def read_stored_user_ids(folder) -> set[int]:
    user_ids = set()
    for file in folder.rglob("*.parquet"):
        column = "id" if file.parent.name == "user_vectors" else "user_id"
        user_ids.update(pd.read_parquet(file).get(column, []))
    return user_ids


@pytest.fixture(scope="module")
def old(spark):
    return Model.train(make_watches_df(spark, OLD_BASKETS))


@pytest.fixture(scope="module")
def new(spark):
    return Model.train(make_watches_df(spark, NEW_BASKETS), feature_count=50)


@pytest.fixture
def folder(old, tmp_path):
    save_model(old, str(tmp_path / "model"))
    return tmp_path / "model"


def test_model_loaded_from_copied_directory_matches_original(
    spark, old, folder, tmp_path
):
    loaded = load_model(spark, str(shutil.copytree(folder, tmp_path / "copy")))
    assert content(loaded) == content(old)
    assert collect_sorted_rows(scoring.recommend_users(loaded)) == collect_sorted_rows(
        scoring.recommend_users(old)
    )


def test_standalone_tables_must_exist_and_are_fully_overwritten(
    spark, old, new, tmp_path
):
    matrix_path, vectors_path, idf_path = (
        str(tmp_path / name) for name in ("matrix", "vectors", "idf")
    )
    for read_fn, path in ((read_matrix, matrix_path), (read_features, vectors_path)):
        with pytest.raises(FileNotFoundError):
            read_fn(spark, path)
    for model in (old, new):
        write_matrix(model.matrix.cells, matrix_path)
        write_features(model.features, model.feature_count, vectors_path)
        assert model.idf.store(idf_path).count() == model.feature_count
    assert collect_sorted_rows(read_matrix(spark, matrix_path)) == collect_sorted_rows(
        new.matrix.cells
    )
    sizes = read_features(spark, vectors_path).select("user_id", "vector_size")
    assert collect_sorted_rows(sizes) == [(user, 50) for user in NEW_BASKETS]


@pytest.mark.parametrize("artifact", ARTIFACT_SCHEMAS)
class TestDamage:
    def test_error_identifies_missing_or_mismatched_artifact(
        self, spark, new, folder, tmp_path, artifact
    ):
        copy_dir = shutil.copytree(
            folder, tmp_path / "copy", ignore=shutil.ignore_patterns(artifact)
        )
        with pytest.raises(ModelError, match=f"'{artifact}' is missing"):
            load_model(spark, str(copy_dir))
        save_model(new, str(tmp_path / "other"))
        shutil.copytree(
            tmp_path / "other/slot-1" / artifact, copy_dir / "slot-1" / artifact
        )
        with pytest.raises(ModelError, match=f"'{artifact}' .* from another model"):
            load_model(spark, str(copy_dir))

    def test_error_identifies_unreadable_artifact(self, spark, folder, artifact):
        # Deliberately corrupt one of the artifact's Parquet files.
        next((folder / "slot-1" / artifact).glob("*.parquet")).write_bytes(
            b"not a table"
        )
        with pytest.raises(ModelError, match=f"'{artifact}' is unreadable"):
            validate_model(load_model(spark, str(folder)))


@pytest.mark.parametrize(
    ("column", "value", "complaint"),
    [
        ("user_id", "user_id + 1000", "disagree on users"),
        ("tf", "tf + 1", "disagree on the total"),
        ("bucket", "bucket % 100", "disagree on the feature count"),
        ("weight", "weight * 2", "disagree on weights"),
    ],
)
def test_inconsistent_artifacts_fail_validation(old, column, value, complaint):
    with pytest.raises(ModelError, match=complaint):
        validate_model(
            replace(old, features=old.features.withColumn(column, F.expr(value)))
        )


def test_interrupted_first_save_is_not_loadable(spark, old, new, tmp_path):
    with stopping_at_commit(1):
        save_model(old, str(tmp_path))
    with pytest.raises(ModelError, match="no finished model"):
        load_model(spark, str(tmp_path))
    assert content(save_model(new, str(tmp_path))) == content(new)


@pytest.mark.parametrize("commit", [1, 2])
def test_model_replacement_is_atomic(spark, old, new, folder, commit):
    with stopping_at_commit(commit):
        save_model(new, str(folder))
    assert content(load_model(spark, str(folder))) == content(
        old if commit == 1 else new
    )
    save_model(new, str(folder))
    assert content(load_model(spark, str(folder))) == content(new)
    assert read_stored_user_ids(folder) == set(NEW_BASKETS)


def test_loaded_model_can_overwrite_its_source(spark, old, folder):
    assert content(save_model(load_model(spark, str(folder)), str(folder))) == content(
        old
    )


@pytest.mark.parametrize("commit", [1, 2])
def test_batch_is_merged_exactly_once_across_retries(spark, folder, commit):
    batch = make_watches_df(spark, NEW_BASKETS)
    with stopping_at_commit(commit):
        merge_watches(str(folder), batch, "june")
    merged = merge_watches(str(folder), batch, "june")
    assert content(merged) == content(
        Model.train(make_watches_df(spark, OLD_BASKETS).union(batch))
    )
    assert merge_watches(str(folder), batch, "june").version == merged.version
    assert all(str(folder) in file for file in merged.features.inputFiles())


def test_change_feed_purges_deleted_user_and_is_idempotent(spark, folder):
    changes = [(1, 666, None, START), (2, 9, [1, 1], START)]
    changes_df = spark.createDataFrame(to_arrow_table("basket_changes", changes))
    expected = content(
        Model.train(make_watches_df(spark, OLD_BASKETS | {666: [], 9: [1, 1]}))
    )
    assert content(replace_baskets(str(folder), changes_df)) == expected
    assert read_stored_user_ids(folder) == {1, 2, 3, 4, 9}
    assert content(replace_baskets(str(folder), changes_df)) == expected


def test_deleted_user_is_restored_by_newer_change_but_not_stale_change(spark, folder):
    def apply_change_and_read_user_ids(*change):
        replace_baskets(
            str(folder),
            spark.createDataFrame(to_arrow_table("basket_changes", [change])),
        )
        return read_stored_user_ids(folder)

    assert 666 not in apply_change_and_read_user_ids(5, 666, None, START)
    merged = merge_watches(str(folder), make_watches_df(spark, {1: [4]}), "july")
    profiles = Model.train(
        make_watches_df(spark, OLD_BASKETS | {1: [1, 2, 4], 666: []})
    ).movie_profiles
    assert collect_sorted_rows(
        merged.prepared["movie_profiles"].entries()
    ) == collect_sorted_rows(profiles.entries())
    assert 666 not in apply_change_and_read_user_ids(
        6, 666, [1], START - timedelta(days=1)
    )
    assert 666 in apply_change_and_read_user_ids(7, 666, [1], START)


def test_interrupted_publish_keeps_previous_table_readable_and_resumes(
    spark, old, new, tmp_path
):
    output_dir = str(tmp_path)
    previous_rows = collect_sorted_rows(scoring.recommend_users(old))
    with stopping_at_commit(3):
        publishing.publish_recommendations(new, output_dir)
    assert (
        collect_sorted_rows(publishing.publish_recommendations(old, output_dir))
        == previous_rows
    )
    with stopping_at_commit(3):
        publishing.publish_recommendations(new, output_dir)
    assert (
        collect_sorted_rows(
            publishing.read_published_recommendations(spark, output_dir)
        )
        == previous_rows
    )

    completed_batch_files = set((tmp_path / "slot-0/batch=0").iterdir())
    recommendations = publishing.publish_recommendations(new, output_dir)
    assert collect_sorted_rows(recommendations) == collect_sorted_rows(
        scoring.recommend_users(new)
    )
    assert set((tmp_path / "slot-0/batch=0").iterdir()) == completed_batch_files
    assert read_stored_user_ids(tmp_path) == set(NEW_BASKETS)


def test_merge_recommendations_replaces_rows_and_is_idempotent(spark, tmp_path):
    table = publishing.open_serving_table(spark, str(tmp_path))

    def merge_and_get_statuses(rows):
        report = publishing.merge_recommendations(
            table, spark.createDataFrame(rows, publishing.RECOMMENDATIONS_SCHEMA)
        )
        assert collect_sorted_rows(table.read()) == rows
        return {row.movie_id: row.status for row in report.collect()}

    merge_and_get_statuses([(1, 10, 3.0, 1), (1, 11, 2.0, 2), (2, 12, 1.0, 1)])
    new_rows = [(1, 10, 4.0, 1), (1, 11, 2.0, 3), (1, 13, 3.0, 2)]
    assert merge_and_get_statuses(new_rows) == {
        10: "kept",
        11: "moved",
        12: "dropped",
        13: "added",
    }
    assert set(merge_and_get_statuses(new_rows).values()) == {"kept"}
    assert table.next_version() == 2
