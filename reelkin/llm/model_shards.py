"""Scoring texts with a model that is cut into shards by ranges of 64-bit keys.

A model within the size limit is broadcast, and scoring is one pass without a shuffle. For a larger
one the keys travel to the shards and the answers travel back. The scores are the same either way.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.llm.words import (
    to_binary_column,
    from_binary_column,
    split_batches,
    run_starts,
    iter_runs,
)
from reelkin.sources.scratch import materialize_to_parquet

# The largest model that every worker is asked to hold.
BROADCAST_BYTES = 256 << 20
# The text that a worker scores at a time while it holds a model. The answers take fifty times that.
SCORING_BYTES = 800_000


class Scorer(Protocol):
    """What a model does inside a task."""

    schema: str

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The keys that some texts need, as (kind, token), and the bounds of each text's tokens."""

    def answer(self, shard: bytes, keys: np.ndarray) -> np.ndarray:
        """A row of doubles for each of some ascending keys of one shard."""

    def scores(self, answers: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """The columns of ``schema``, from answers laid out as (value, kind, token)."""


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """The shard of each key. Ascending keys have ascending shards."""
    return ((keys >> 32) * np.uint64(shard_count) >> 32).astype(np.int32)


def partition_by_shard(
    keys: np.ndarray, shard_count: int, **values: np.ndarray
) -> dict[str, pa.Array]:
    """Columns with one row per shard, holding its ascending keys and their values as raw bytes."""
    shards = assign_shards(keys, shard_count)
    starts = run_starts(shards)
    offsets = np.append(starts, len(keys))
    packed = {name: to_binary_column(array, offsets) for name, array in values.items()}
    return {
        "shard": pa.array(shards[starts]),
        "keys": to_binary_column(keys, offsets),
        **packed,
    }


def find_keys(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the keys that are among the ascending ``known``, and their places there."""
    places = np.searchsorted(known, keys)
    found = np.flatnonzero(places < len(known))
    found = found[known[places[found]] == keys[found]]
    return found, places[found]


@dataclass(frozen=True)
class ModelShards:
    """A stored table of ``(shard, content, size)``. A shard without a row has empty content."""

    table: DataFrame
    count: int

    @classmethod
    def store(cls, shards: DataFrame, count: int) -> "ModelShards":
        return cls(
            materialize_to_parquet(
                shards.withColumn("size", F.octet_length("content")), "model"
            ),
            count,
        )

    @functools.cached_property
    def size(self) -> int:
        return self.table.agg(F.sum("size")).first()[0] or 0

    @functools.cached_property
    def _broadcasts(self) -> dict[int, Broadcast]:
        context = self.table.sparkSession.sparkContext
        return {
            row.shard: context.broadcast(row.content)
            for row in self.table.toLocalIterator()
        }

    def score(
        self, documents: DataFrame, scorer: Scorer, carry: Sequence[Column | str]
    ):
        """For each row, the columns in ``carry`` and the scores of its ``text``."""
        texts = documents.select(F.struct(*carry).alias("carried"), "text")
        scores = StructType.fromDDL(scorer.schema)
        schema = StructType([texts.schema["carried"], *scores])
        route = self._by_broadcast if self.size <= BROADCAST_BYTES else self._by_shuffle
        return route(texts, scorer, schema).select("carried.*", *scores.names)

    def _by_broadcast(
        self, texts: DataFrame, scorer: Scorer, schema: StructType
    ) -> DataFrame:
        shared, count = self._broadcasts, self.count

        def look_up(keys: np.ndarray) -> np.ndarray:
            shards = assign_shards(keys, count)
            answers = []
            for start, end in iter_runs(shards):
                held = shared.get(shards[start])
                answers.append(
                    scorer.answer(held.value if held else b"", keys[start:end])
                )
            return np.concatenate(answers)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _score_chunk(chunk, scorer, look_up)
                for chunk in split_batches(batches, SCORING_BYTES)
            )

        return texts.mapInArrow(score, schema)

    def _by_shuffle(
        self, texts: DataFrame, scorer: Scorer, schema: StructType
    ) -> DataFrame:
        """Each chunk of texts asks for a key once, so that frequent words make no shard hot."""
        count = self.count

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                rows = pa.ListArray.from_arrays(
                    [0, len(chunk)], chunk.to_struct_array()
                )
                yield pa.record_batch({"rows": rows})

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk, rows in zip(batch["chunk"], batch["rows"]):
                    keys, _ = scorer.keys(rows.values.field("text"))
                    asked = partition_by_shard(_unique_with_inverse(keys)[0], count)
                    yield pa.record_batch(
                        {**asked, "chunk": pa.repeat(chunk, len(asked["keys"]))}
                    )

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = {}
            for batch in batches:
                shards = batch["shard"].to_numpy()
                asks = batch["chunk"].is_valid().to_numpy(zero_copy_only=False)
                for start, end in iter_runs(shards, asks):
                    rows = batch.slice(start, end - start)
                    if not asks[start]:
                        held = {shards[start]: rows["keys"][0].as_py()}
                        continue
                    keys, offsets = from_binary_column(rows["keys"], np.uint64)
                    distinct, places = _unique_with_inverse(keys)
                    found = scorer.answer(held.get(shards[start], b""), distinct)[
                        places
                    ]
                    answers = to_binary_column(found.ravel(), offsets * found.shape[1])
                    yield rows.select(["chunk", "shard"]).append_column(
                        "answers", answers
                    )

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, answers in zip(batch["rows"], batch["answers"]):
                    found, _ = from_binary_column(answers.values, np.float64)
                    chunk = pa.RecordBatch.from_struct_array(rows.values)
                    yield _score_chunk(
                        chunk, scorer, lambda keys: found.reshape(len(keys), -1)
                    )

        # Chunks and their numbers depend on the run, so they are stored before they are used twice.
        packed = texts.mapInArrow(
            pack, texts.select(F.array(F.struct("*")).alias("rows")).schema
        )
        packed = materialize_to_parquet(
            packed.withColumn("chunk", F.monotonically_increasing_id()), "chunks"
        )
        contents = self.table.select("shard", F.col("content").alias("keys"))
        answers = (
            packed.mapInArrow(ask, "shard int, keys binary, chunk bigint")
            .unionByName(contents, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", F.asc_nulls_first("chunk"))
            .mapInArrow(answer, "chunk bigint, shard int, answers binary")
            .groupBy("chunk")
            .agg(
                F.sort_array(F.collect_list(F.struct("shard", "answers"))).alias(
                    "parts"
                )
            )
            .select("chunk", "parts.answers")
        )
        return packed.join(answers, "chunk").mapInArrow(score, schema)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the place of each key among them."""
    codes, distinct = pd.factorize(keys.ravel())
    order = np.argsort(distinct)
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return distinct[order], places[codes].reshape(keys.shape)


def _score_chunk(
    chunk: pa.RecordBatch, scorer: Scorer, look_up: Callable[[np.ndarray], np.ndarray]
) -> pa.RecordBatch:
    keys, bounds = scorer.keys(chunk["text"])
    distinct, places = _unique_with_inverse(keys)
    answers = np.ascontiguousarray(look_up(distinct).T).take(places, axis=1)
    return pa.record_batch(
        {"carried": chunk["carried"], **scorer.scores(answers, bounds)}
    )
