import json
import random

import pyarrow.parquet as pq
import pytest

from reelkin.sources.keyed_table import KeyedTable
from tests.helpers import collect_sorted_rows

SCHEMA = "id bigint, amount bigint"


def test_replace_matches_dict_across_slot_reuse_and_replayed_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], period="id div 7")
    rng, expected = random.Random(1), {}
    for version in range(8):
        changed_keys = rng.sample(range(8), 4)
        upserts = {key: rng.randrange(3) for key in changed_keys[:3]}
        expected = {
            key: amount for key, amount in expected.items() if key not in changed_keys
        } | upserts
        keys_df = spark.createDataFrame([(key,) for key in changed_keys], "id bigint")
        for _ in range(1 + version % 2):
            existing_df = table.read(before=version, matching=keys_df)
            table.replace(
                version,
                existing_df,
                spark.createDataFrame(list(upserts.items()), SCHEMA),
            )
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len(list(tmp_path.glob("shard=0_*/*"))) == 3


def test_read_ignores_version_without_commit_marker(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(0, spark.createDataFrame([(1, 1)], SCHEMA))
    (shard_dir,) = tmp_path.glob("shard=*")
    spark.createDataFrame([(1, 2)], SCHEMA).write.parquet(f"{shard_dir}/slot=1")
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_versions_cannot_be_skipped(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    with pytest.raises(ValueError, match="expects version 0"):
        table.upsert(2, spark.createDataFrame([], SCHEMA))


def test_emptied_shard_stays_empty_after_slot_reuse(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    for version, rows in enumerate([[(1, 1)], [(1, 2)], [(1, 3)], [], [], [(2, 4)]]):
        table.replace(
            version, table.read(before=version), spark.createDataFrame(rows, SCHEMA)
        )
        assert collect_sorted_rows(table.read()) == rows


def test_shard_is_stored_as_full_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(0, spark.createDataFrame([(1, 1), (2, 2), (3, 3)], SCHEMA))
    table.replace(
        1, table.read().filter("id > 1"), spark.createDataFrame([(2, 5)], SCHEMA)
    )
    (latest_slot_dir,) = tmp_path.glob("shard=*/slot=1")
    snapshot = pq.read_table(latest_slot_dir, partitioning=None).sort_by("id")
    assert snapshot.to_pydict() == {"id": [1, 2], "amount": [1, 5]}
    assert collect_sorted_rows(table.read(before=1)) == [(1, 1), (2, 2), (3, 3)]


def test_upsert_deduplicates_null_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    for version in range(2):
        table.upsert(version, spark.createDataFrame([(None, version)] * 2, SCHEMA))
    assert collect_sorted_rows(table.read()) == [(None, 1)]


def test_rejects_legacy_table_stored_as_deltas(spark, tmp_path):
    marker = {"hashes": 8, "writes": {"0_1": 2}, "version": 1}
    (tmp_path / "_version-1.json").write_text(json.dumps(marker))
    with pytest.raises(ValueError, match="has to be built again"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]).read()
