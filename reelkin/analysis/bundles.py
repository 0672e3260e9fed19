"""Frequent itemset mining over watched movies.

Apriori (Agrawal and Srikant, 1994) extends itemsets one movie at a time, so the size limit also
bounds the work. Support is counted on 64-user bitmaps to avoid enumerating each user's subsets.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import broadcast_if_small
from reelkin.recommender.co_watching import count_co_viewers
from reelkin.recommender.matrix import WatchedMatrix, compute_movie_stats
from reelkin.session import run_concurrently
from reelkin.sources.scratch import materialize, materialize_with_count


def find_frequent_itemsets(
    matrix: WatchedMatrix, min_support: int, max_size: int
) -> DataFrame:
    """Return ``(movie_ids, support)`` for itemsets up to ``max_size`` that meet ``min_support``."""
    frequent_items = compute_movie_stats(matrix.cells).filter(
        F.col("viewers") >= min_support
    )
    frequent_items = materialize(
        frequent_items.select("movie_id", "viewers").toDF("movie_1", "support")
    )

    def find_frequent_pairs() -> tuple[DataFrame, int]:
        return materialize_with_count(
            count_co_viewers(matrix, F.lit(min_support))
            .filter(F.col("movie_id") < F.col("also_id"))
            .select("movie_id", "also_id", "shared_users")
            .toDF(*_item_column_names(2), "support")
        )

    bitmaps, (itemsets, itemset_count) = run_concurrently(
        frequent_items.sparkSession,
        lambda: _build_viewer_bitmaps(matrix, frequent_items),
        find_frequent_pairs,
    )
    levels = [frequent_items, itemsets]
    while itemset_count and len(levels) < max_size:
        support_counts = _count_support(
            _generate_candidates(levels[-1], levels[1]), bitmaps
        )
        itemsets, itemset_count = materialize_with_count(
            support_counts.filter(F.col("support") >= min_support)
        )
        levels.append(itemsets)
    return reduce(
        DataFrame.union,
        [
            itemsets.select(
                F.array(*_item_column_names(size)).alias("movie_ids"), "support"
            )
            for size, itemsets in enumerate(levels[:max_size], start=1)
        ],
    )


def _item_column_names(size: int) -> list[str]:
    return [f"movie_{position}" for position in range(1, size + 1)]


def _build_viewer_bitmaps(
    matrix: WatchedMatrix, frequent_items: DataFrame
) -> DataFrame:
    """Build ``(movie_id, word, bits)`` viewer bitmaps for frequent movies, 64 users per word."""
    user_index = matrix.cells.select("user_id").distinct()
    user_index = materialize(
        user_index.withColumn("number", F.monotonically_increasing_id())
    )
    return materialize(
        matrix.with_movie_columns(
            frequent_items.withColumnRenamed("movie_1", "movie_id")
        )
        .join(user_index, "user_id")
        .groupBy("movie_id", F.shiftright("number", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(number % 64))")).alias("bits"))
    )


def _generate_candidates(
    frequent_itemsets: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Extend sorted itemsets by one movie, pruning candidates that have an infrequent subset."""
    itemsets = frequent_itemsets.drop("support")
    *prefix_cols, new_col = _item_column_names(len(itemsets.columns) + 1)
    candidates = itemsets.join(
        frequent_pairs.drop("support").toDF(prefix_cols[-1], new_col), prefix_cols[-1]
    )
    for subset_cols in combinations(prefix_cols, len(prefix_cols) - 1):
        candidates = candidates.join(
            itemsets.toDF(*subset_cols, new_col), [*subset_cols, new_col], "left_semi"
        )
    return candidates.select(*prefix_cols, new_col)


def _count_support(candidates: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Count candidate support by intersecting item bitmaps, once per distinct prefix."""
    candidates, candidate_count = materialize_with_count(candidates)
    item_cols = candidates.columns
    intersections = bitmaps.toDF(item_cols[0], "word", "common")
    for size, item_col in enumerate(item_cols[1:], start=1):
        prefixes = candidates.select(item_cols[: size + 1]).distinct()
        intersections = (
            intersections.join(
                broadcast_if_small(prefixes, candidate_count), item_cols[:size]
            )
            .join(bitmaps.toDF(item_col, "word", "bits"), [item_col, "word"])
            .withColumn("common", F.col("common").bitwiseAND(F.col("bits")))
            .filter(F.col("common") != 0)
            .drop("bits")
        )
    return intersections.groupBy(item_cols).agg(
        F.sum(F.bit_count("common")).alias("support")
    )
