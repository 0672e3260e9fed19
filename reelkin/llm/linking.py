"""Link similar items within each group without materializing a table of pairs.

Each task compares the items in a tile and returns a link count and one connected item for each.
Three optimisations keep a skewed group from putting quadratic work on a single task:

* Exact duplicates are collapsed up front into one item with a ``copies`` count.
* In a skewed group, items very close to the same pivot form a clique by the triangle inequality.
  Their link counts are derived from the clique size, without pairwise comparison.
* The rest of a skewed group is split into blocks, and each tile is a pair of blocks.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.frames import align_batches_to_groups
from reelkin.llm.words import iter_runs
from reelkin.operators.components import connected_components, union_components
from reelkin.operators.joins import broadcast_if_small, with_group_totals
from reelkin.sources.scratch import materialize, materialize_with_count

# Target block size, in items and in bytes of item data.
BLOCK_ITEMS = 768
BLOCK_BYTES = 8_000_000

Pairs = tuple[np.ndarray, np.ndarray]


def collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate a materialized table of ``(id, digest, ...)`` by digest.

    Returns the members, one ``(id, n_rows, leader, copies)`` row per id, and the representatives'
    sketches with their ``copies``. A digest's representative (``leader``) is its lowest id. Null
    ids are dropped, each id uses its lowest digest, and ids with no digest have a null ``leader``.
    """
    id_digests = materialize(
        sketches.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("digest").alias("digest"), F.count("*").alias("n_rows"))
    )
    has_digest = F.col("digest").isNotNull()
    assigned = with_group_totals(
        id_digests.filter(has_digest), "digest", leader=F.min("id"), copies=F.count("*")
    )
    members = materialize(
        assigned.unionByName(id_digests.filter(~has_digest), allowMissingColumns=True)
    )
    representatives = members.filter(F.col("id") == F.col("leader")).select(
        "id", "digest", "copies"
    )
    return members.drop("digest"), sketches.join(
        representatives, ["id", "digest"]
    ).dropDuplicates(["id"])


def link_within_groups(
    memberships: DataFrame,
    group: Sequence[str],
    items: DataFrame,
    filter_pairs: Callable[[pa.RecordBatch, Pairs], Pairs],
    clings: Callable[[bytes, bytes], bool],
) -> DataFrame:
    """Return ``(id, root, links)``: an item, a connected item and a copy-weighted link count.

    ``memberships`` is a materialized table of the numeric ``group`` columns, ``id`` and the
    ``size`` of the item's data. ``items`` is a materialized table of ``(id, copies, data)``.
    ``filter_pairs`` selects the matches among candidate pairs of a tile's rows. ``clings`` checks
    whether an item is close enough to a pivot to count as linked to that pivot's entire clique.
    """
    load = F.least(
        F.greatest(F.col("size") / BLOCK_BYTES, F.lit(1 / BLOCK_ITEMS)), F.lit(1.0)
    )
    memberships = memberships.select(*group, "id", load.alias("load"))
    items = items.select("id", "copies", "data")
    skewed_groups, skewed_count = materialize_with_count(
        memberships.groupBy(*group)
        .agg(F.ceil(F.sum("load")).alias("blocks"), F.min("id").alias("pivot"))
        .filter(F.col("blocks") > 1)
    )
    if not skewed_count:
        single_tile_columns = dict.fromkeys(["block", "low", "high"], F.lit(0)) | {
            "clique": F.col("id")
        }
        tiles = memberships.join(items, "id").withColumns(
            single_tile_columns | {"clings": F.lit(False)}
        )
        return materialize(_compare_within_tiles(tiles, group, filter_pairs))

    cliques = _assign_cliques(
        memberships, group, skewed_groups, skewed_count, items, clings
    )
    skewed_members = memberships.join(
        broadcast_if_small(skewed_groups, skewed_count), list(group), "left_semi"
    )
    block_plan = broadcast_if_small(
        _plan_group_blocks(skewed_members.join(cliques, "id", "left"), group),
        skewed_count,
    )
    group_items = memberships.join(items, "id").join(
        cliques.drop("copies"), "id", "left"
    )
    tile_links = _compare_within_tiles(
        _replicate_to_tiles(group_items.join(block_plan, list(group), "left")),
        group,
        filter_pairs,
    )
    clique_links = with_group_totals(cliques, "clique", total=F.sum("copies")).select(
        "id", "clique", F.col("total") - F.col("copies")
    )
    return materialize(tile_links.union(clique_links))


def assign_clusters(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(id, n_rows, n_links, class_id)`` per member, given the representatives' links."""
    roots = connected_components(links.select("id", "root")).toDF("id", "root")
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    # Only representatives match in these joins. Group aggregates propagate results to duplicates.
    has_representative = F.col("leader").isNotNull()
    enriched = materialize(
        members.join(degrees, "id", "left").join(roots, "id", "left")
    )
    propagated = with_group_totals(
        enriched.filter(has_representative),
        "leader",
        outer_links=F.max("links"),
        lowest=F.min("root"),
    )
    link_count = F.coalesce("outer_links", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    cluster_id = F.coalesce("lowest", "leader", "id").alias("class_id")
    all_members = propagated.unionByName(
        enriched.filter(~has_representative), allowMissingColumns=True
    )
    return all_members.select("id", "n_rows", link_count.alias("n_links"), cluster_id)


def _assign_cliques(
    memberships: DataFrame,
    group: Sequence[str],
    skewed_groups: DataFrame,
    skewed_count: int,
    items: DataFrame,
    clings: Callable[[bytes, bytes], bool],
) -> DataFrame:
    """Return ``(id, copies, clique)``, using the lowest close pivot in each item's skewed groups."""

    @F.arrow_udf("boolean")
    def is_close(data: pa.Array, pivot_data: pa.Array) -> pa.Array:
        return pa.array(
            map(clings, data.to_pylist(), pivot_data.to_pylist()), pa.bool_()
        )

    # Salt each pivot, with one replica per block of its largest group, to avoid a hot join key.
    skewed_groups = skewed_groups.withColumn(
        "blocks", F.max("blocks").over(Window.partitionBy("pivot"))
    )
    salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    pivots = (
        skewed_groups.select("pivot", "blocks")
        .distinct()
        .join(items, F.col("pivot") == F.col("id"))
        .select("pivot", salts.alias("salt"), F.col("data").alias("pivot_data"))
    )
    return materialize(
        memberships.join(broadcast_if_small(skewed_groups, skewed_count), list(group))
        .select("id", "pivot", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("salt"))
        .distinct()
        .join(items, "id")
        .join(pivots, ["pivot", "salt"])
        .filter(is_close("data", "pivot_data"))
        .groupBy("id", "copies")
        .agg(F.min("pivot").alias("clique"))
    )


def _plan_group_blocks(skewed_members: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each skewed group's largest clique (``core``) and its core and non-core block counts."""
    clique_load = F.when(F.col("clique").isNotNull(), F.struct("load", "clique"))
    core_load = F.coalesce("largest.load", F.lit(0.0))
    return materialize(
        skewed_members.groupBy(*group, "clique")
        .agg(F.sum("load").alias("load"))
        .groupBy(*group)
        .agg(F.sum("load").alias("load"), F.max(clique_load).alias("largest"))
        .select(
            *group,
            F.col("largest.clique").alias("core"),
            F.ceil(core_load).alias("core_blocks"),
            F.ceil(F.col("load") - core_load).alias("open_blocks"),
        )
    )


def _replicate_to_tiles(group_items: DataFrame) -> DataFrame:
    """Replicate each item to every tile containing its block, skipping pairs of core blocks."""
    in_core = F.col("clique") == F.col("core")
    non_core_blocks = F.coalesce("open_blocks", F.lit(1))
    id_hash = F.xxhash64("id")
    block = F.when(
        in_core, non_core_blocks + F.pmod(id_hash, F.col("core_blocks"))
    ).otherwise(F.pmod(id_hash, non_core_blocks))
    tile_count = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + F.coalesce("core_blocks", F.lit(0))
    )
    return (
        group_items.withColumns({"block": block, "partners": tile_count})
        .filter(F.col("partners") > 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {
                "low": F.least("block", "partner"),
                "high": F.greatest("block", "partner"),
                "clings": F.col("clique").isNotNull(),
                "clique": F.coalesce("clique", "id"),
            }
        )
    )


def _compare_within_tiles(
    tiles: DataFrame,
    group: Sequence[str],
    filter_pairs: Callable[[pa.RecordBatch, Pairs], Pairs],
) -> DataFrame:
    tile_keys = [*group, "low", "high"]
    item_columns = ["block", "id", "copies", "clique", "clings"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, tile_keys):
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in tile_keys + item_columns
            }
            roots = columns["id"].copy()
            link_counts = np.zeros(len(batch), np.int64)
            for start, end in iter_runs(*[columns[name] for name in tile_keys]):
                rows = {name: values[start:end] for name, values in columns.items()}
                left, right = _get_pairs_to_compare(rows)
                if len(left):
                    left, right = filter_pairs(
                        batch.slice(start, end - start), (left, right)
                    )
                    roots[start:end] = rows["id"][
                        union_components(np.arange(end - start), left, right)
                    ]
                    np.add.at(link_counts, start + left, rows["copies"][right])
                    np.add.at(link_counts, start + right, rows["copies"][left])
            result = pa.record_batch(
                {"id": columns["id"], "root": roots, "links": link_counts}
            )
            yield result.filter(link_counts > 0)

    return (
        tiles.select(*tile_keys, *item_columns, "data")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "id")
        .mapInArrow(compare_partition, "id bigint, root bigint, links bigint")
    )


def _get_pairs_to_compare(rows: dict[str, np.ndarray]) -> Pairs:
    """Return the row index pairs unique to this tile, excluding pairs within the same clique."""
    if rows["low"][0] == rows["high"][0]:
        pair_mask = rows["id"][:, None] < rows["id"]
    else:
        pair_mask = rows["block"][:, None] < rows["block"]
    clique, in_clique = rows["clique"], rows["clings"]
    if in_clique.any():
        pair_mask &= ~((clique[:, None] == clique) & in_clique[:, None] & in_clique)
    return np.nonzero(pair_mask)
