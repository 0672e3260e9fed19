"""Test the recommender against hand-checked values for a few baskets and against Spark MLlib."""

import numpy as np
import pytest
from pyspark.ml.feature import IDF, HashingTF
from pyspark.mllib.linalg.distributed import CoordinateMatrix
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_bucket, hash_uniform
from reelkin.plans.inputs import Inputs
from reelkin.recommender import matrix, ml_exchange, scoring
from reelkin.recommender.inspection import describe_users
from reelkin.recommender.model import Model
from tests.helpers import collect_sorted_rows, make_watches_df

# Covers a repeat watch, tied scores, non-contiguous IDs and a user with no movies in common.
BASKETS = {0: [0, 1, 2], 1: [0, 1], 2: [1, 2, 2, 3], 3: [3, 5], 4: [7]}
EXPECTED_SIMILARITIES = [
    (0, 1, 0.756999),
    (0, 2, 0.662142),
    (1, 2, 0.127788),
    (2, 3, 0.230864),
]
EXPECTED_RECOMMENDATIONS = {
    0: {1: 1.419141, 2: 1.324283, 0: 0.756999, 3: 0.662142},
    1: {2: 1.012576, 1: 0.884787, 0: 0.756999, 3: 0.127788},
    2: {0: 0.789930, 1: 0.789930, 2: 0.662142, 3: 0.230864, 5: 0.230864},
    3: {2: 0.461729, 1: 0.230864, 3: 0.230864},
}


def to_ranked_rows(recommendations: dict[int, dict[int, float]]) -> list[tuple]:
    return sorted(
        (query_id, movie_id, score, rank)
        for query_id, scores in recommendations.items()
        for rank, (movie_id, score) in enumerate(scores.items(), start=1)
    )


@pytest.fixture(scope="module")
def model(spark):
    return Model.train(make_watches_df(spark, BASKETS))


def test_hash_bucket_matches_known_values(spark):
    expected = [(-1, 9993), (0, 5805), (1, 669), (2**32, 6213), (2**63 - 1, 4971)]
    movies_df = spark.createDataFrame(
        [(movie_id,) for movie_id, _ in expected], "movie_id bigint"
    )
    assert (
        collect_sorted_rows(movies_df.select("*", hash_bucket("movie_id", 10_000)))
        == expected
    )


@pytest.mark.parametrize("feature_count", [0, -1, 2**31])
def test_rejects_invalid_feature_counts(feature_count):
    with pytest.raises(ValueError, match="feature count"):
        hash_bucket("movie_id", feature_count)


def test_features_are_independent_of_id_type_and_partitioning(spark, model):
    downcast_df = make_watches_df(spark, BASKETS).selectExpr(
        "int(user_id)", "smallint(movie_id)"
    )
    assert collect_sorted_rows(
        Model.train(downcast_df.repartition(5)).features
    ) == collect_sorted_rows(model.features)


def test_user_vector_norms(model):
    norms = [row[-1] for row in collect_sorted_rows(describe_users(model))]
    assert norms == [1.060805, 0.803029, 1.602082, 1.299, 1.098612]


def test_no_recommendations_for_unknown_or_isolated_users_or_zero_k(model):
    assert scoring.recommend_one_user(model, 99).isEmpty()
    assert scoring.recommend_one_user(model, 4).isEmpty()
    assert scoring.recommend_users(model, k=0).isEmpty()


def test_hash_collisions_make_unrelated_users_similar(spark):
    recommendations_df = scoring.recommend_one_user(
        Model.train(make_watches_df(spark, BASKETS), 4), 4
    )
    assert collect_sorted_rows(recommendations_df) == to_ranked_rows(
        {4: {3: 1.115355, 2: 0.816497, 5: 0.707107, 1: 0.408248}}
    )


def test_movie_watched_by_all_users_adds_no_similarity_but_can_be_recommended(spark):
    model = Model.train(make_watches_df(spark, {0: [0], 1: [0, 1], 2: [0, 1, 2]}))
    expected = {
        1: dict.fromkeys([0, 1, 2], 0.383333),
        2: dict.fromkeys([0, 1], 0.383333),
    }
    assert collect_sorted_rows(scoring.recommend_users(model)) == to_ranked_rows(
        expected
    )


def test_basket_scoring_counts_unseen_movies_and_allows_user_id_overlap(spark, model):
    baskets_df = matrix.baskets_from_rows(
        spark, [(-1, [0, 3, 3, 9]), (3, [9, 3, 0, 3]), (8, [])]
    )
    scores = {2: 0.697514, 1: 0.696887, 3: 0.565408, 0: 0.443718, 5: 0.312239}
    assert collect_sorted_rows(
        scoring.recommend_baskets(model, baskets_df)
    ) == to_ranked_rows({-1: scores, 3: scores})


def test_trains_on_any_user_item_table(spark, data_dirs):
    orders_df = spark.read.parquet(f"{data_dirs['sf0.01']}/orders.parquet")
    items_df = spark.read.parquet(f"{data_dirs['sf0.01']}/lineitem.parquet")
    purchases_df = orders_df.join(items_df, orders_df.o_orderkey == items_df.l_orderkey)
    model = Model.train(
        purchases_df.selectExpr("o_custkey as user_id", "l_partkey as movie_id")
    )
    expected = {
        547: 2.097264,
        1291: 2.005330,
        1172: 1.762162,
        1643: 1.694608,
        1437: 1.694420,
    }
    assert collect_sorted_rows(scoring.recommend_one_user(model, 0)) == to_ranked_rows(
        {0: expected}
    )


def test_watch_log_scan_prunes_columns_and_pushes_down_filters(
    spark, data_dirs, capsys
):
    Inputs(spark, data_dirs["sf0.001"]).cells().explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id)]" in plan


def test_user_sampling_is_independent_of_duplicates_and_partitioning(spark):
    users_df = spark.range(100).toDF("user_id")
    duplicated_df = users_df.union(users_df.filter("user_id < 5")).repartition(7)
    assert collect_sorted_rows(
        matrix.draw_users(users_df, 10, 1)
    ) == collect_sorted_rows(matrix.draw_users(duplicated_df, 10, 1))
    assert matrix.draw_users(users_df.limit(3), 10, 1).count() == 3


def test_user_sampling_is_uniform_across_seeds(spark):
    users_df = spark.createDataFrame([(0,), (1,), (2**40,), (-7,)], "user_id bigint")
    sort_keys = np.array(
        users_df.select(
            [hash_uniform("user_id", seed) for seed in range(400)]
        ).collect()
    )
    assert np.bincount(sort_keys.argmin(axis=0)) == pytest.approx([100] * 4, abs=30)


def test_scoring_plan_avoids_cross_join_and_applies_top_k_before_shuffle(model, capsys):
    scoring.recommend_users(model).explain()
    plan = capsys.readouterr().out
    assert "Partial" in plan and "WindowGroupLimit" in plan
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


class TestSparkMl:
    def test_features_match_hashing_tf_and_idf(self, spark, tmp_path):
        model = Model.train(make_watches_df(spark, BASKETS), 7)
        hashing_tf = HashingTF(numFeatures=7, inputCol="movie_ids", outputCol="tf")
        tf_df = hashing_tf.transform(matrix.group_baskets(model.matrix.cells))
        expected_df = (
            IDF(inputCol="tf", outputCol="features").fit(tf_df).transform(tf_df)
        )
        exported_df = ml_exchange.export_features(
            model.features, 7, str(tmp_path / "features")
        )
        for actual, expected in zip(
            *(df.sort("user_id").collect() for df in (exported_df, expected_df))
        ):
            assert actual.tf == expected.tf
            np.testing.assert_allclose(
                actual.features.toArray(), expected.features.toArray()
            )

    def test_user_similarities_match_column_similarities(self, model):
        bucket_user_matrix = CoordinateMatrix(
            model.features.select("bucket", "user_id", "weight").rdd
        )
        similarities = (
            bucket_user_matrix.toRowMatrix().columnSimilarities().entries.collect()
        )
        assert (
            sorted((entry.i, entry.j, round(entry.value, 6)) for entry in similarities)
            == EXPECTED_SIMILARITIES
        )

    def test_model_from_coordinates_matches_trained_model(self, spark, model):
        entries_df = (
            make_watches_df(spark, BASKETS)
            .toDF("i", "j")
            .withColumn("value", F.lit(1.0))
        )
        imported_model = ml_exchange.model_from_coordinates(entries_df, 10_000)
        assert collect_sorted_rows(imported_model.features) == collect_sorted_rows(
            model.features
        )
