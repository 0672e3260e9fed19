"""Toxicity scoring with two class-conditional Kneser-Ney bigram models.

One model represents toxic text and the other ordinary text. A document is scored by the difference
between their per-token log-likelihoods. Independently trained models would differ randomly on every
rare n-gram, and that noise would outweigh the few informative words. Both models therefore start
from pooled counts, and an n-gram uses class-specific counts only as far as the evidence supports.

Tokens are lowercased words split into short subword pieces. Inflections of a word then share their
first piece, and unseen inflections back off to it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.frames import unique_column_name
from reelkin.llm.model_shards import ModelShards, find_keys
from reelkin.llm.words import (
    Words,
    split_batches,
    extend,
    hash_ngrams,
    sizes_to_offsets,
    concat_ranges,
)
from reelkin.operators.joins import broadcast_if_small
from reelkin.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    materialize_to_parquet,
)

PIECE_BYTES = 6
# Passages of this many tokens are deduplicated, so each counts once per class.
PASSAGE_TOKENS = 6
DISCOUNT = 0.75
# Bigrams below this count are pruned, and their full count goes to the lower-order model.
KEPT_PAIR_COUNT = 5
# An n-gram is associated with toxicity if its odds exceed the baseline odds by this factor...
LEAN_ODDS = 4.0
# ...with a likelihood-ratio statistic of at least this value (chi-squared at p = 0.01).
LEAN_EVIDENCE = 6.63
# Margins of toxic texts span orders of magnitude, so those above this value are log-scaled.
MARGIN_UNIT = 0.01
SHARD_ENTRIES = 250_000
REJECTION_SCORE = 0.7

_CLASSES = ("toxic", "ordinary")
_VALUES = ("toxic", "ordinary", "toxic_backoff", "ordinary_backoff")
_END_OF_TEXT = np.uint64(1)
_ASCII_SEPARATORS = np.array(
    [code < 128 and not chr(code).isalnum() for code in range(256)]
)
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"


@dataclass(frozen=True)
class _KneserNeyScorer:
    """Scores text from unigram continuation counts, backoff weights and bigram probabilities."""

    continuation_totals: tuple[float, float]

    schema = "n_tokens bigint, toxic_likelihood double, ordinary_likelihood double"

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens, bounds = _hash_tokens(texts)
        return np.stack([tokens, extend(np.roll(tokens, 1), tokens)]), bounds

    def answer(self, shard: bytes, keys: np.ndarray) -> np.ndarray:
        shard_keys, *values = np.frombuffer(shard, np.float64).reshape(
            1 + len(_VALUES), -1
        )
        lookup_results = np.tile([0.0, 0.0, 1.0, 1.0], (len(keys), 1))
        found, indices = find_keys(shard_keys.view(np.uint64), keys)
        lookup_results[found] = np.stack([column[indices] for column in values], axis=1)
        return lookup_results

    def scores(
        self, lookup_results: np.ndarray, bounds: np.ndarray
    ) -> dict[str, np.ndarray]:
        columns = {"n_tokens": np.diff(bounds)}
        for class_index, name in enumerate(_CLASSES):
            (continuations, bigram_probs), backoff = lookup_results[
                class_index
            ], np.roll(lookup_results[2 + class_index, 0], 1)
            probs = (
                bigram_probs
                + backoff
                * (continuations + DISCOUNT)
                / self.continuation_totals[class_index]
            )
            log_likelihood = np.add.reduceat(np.log(probs), bounds[:-1])
            columns[f"{name}_likelihood"] = log_likelihood / columns["n_tokens"]
        return columns


@dataclass(frozen=True)
class ToxicityModel:
    shards: ModelShards
    scorer: _KneserNeyScorer
    usual_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def train(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = 10_000
    ) -> "ToxicityModel":
        """Fit both models on full ``(doc_id, text)`` documents with ``(doc_id, toxic)`` labels.

        Samples at most ``max_examples`` labelled documents per class by id hash. Labels that
        contain a null or have no matching document are ignored. An id is toxic if any of its labels
        is positive, and the lexicographically smallest text is used if it has several. If either
        class has no examples, nothing can be learned and every text scores 0.5.
        """
        examples, class_sizes = _sample_examples(documents, labels, max_examples)
        shards, scorer = _fit_kneser_ney(_count_bigrams(examples))
        if not all(class_sizes):
            return cls(shards, scorer)
        scored = shards.score(examples, scorer, ["toxic"]).select(
            "toxic", _likelihood_margin()
        )
        toxic, margins = np.array(sorted(scored.collect())).T
        baseline = float(np.median(margins[toxic == 0]))
        scaled_margins = np.arcsinh((margins - baseline) / MARGIN_UNIT)
        return cls(
            shards,
            scorer,
            baseline,
            *_calibrate(toxic > 0, scaled_margins, class_sizes),
        )

    def score(
        self,
        documents: DataFrame,
        passthrough_cols: Sequence[Column | str] = ("doc_id",),
    ) -> DataFrame:
        """Return ``passthrough_cols``, ``n_tokens``, both mean log-likelihoods and ``score`` per row.

        ``score`` is the calibrated probability that the text is toxic, and depends only on the full
        ``text``. Null text is treated as empty and has only the end-of-text token. Null and
        duplicate ids pass through, and other columns are ignored.
        """
        logit = (
            self.slope
            * F.asinh((_likelihood_margin() - self.usual_margin) / MARGIN_UNIT)
            + self.intercept
        )
        scored = self.shards.score(documents, self.scorer, passthrough_cols)
        return scored.withColumn("score", 1 / (1 + F.exp(-logit)))

    def keep_ordinary(
        self, documents: DataFrame, threshold: float = REJECTION_SCORE
    ) -> DataFrame:
        """Return rows scoring below ``threshold`` unchanged, regardless of ids or other columns."""
        temp_name = unique_column_name(documents, "rejected")
        join_key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
        scored = self.score(documents, [join_key.alias(temp_name)])
        rejected, count = materialize_with_count(
            scored.filter(F.col("score") >= threshold).select(temp_name)
        )
        return documents.join(
            broadcast_if_small(rejected, count),
            join_key == F.col(temp_name),
            "left_anti",
        )


def _likelihood_margin() -> Column:
    return F.col("toxic_likelihood") - F.col("ordinary_likelihood")


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets.

    Each end-of-text token also serves as the bigram history of the next text's first token.
    """
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " ")
    words = Words.split(texts, _ASCII_SEPARATORS)
    piece_counts = (words.ends - words.starts - 1) // PIECE_BYTES + 1
    starts = np.repeat(words.starts, piece_counts) + PIECE_BYTES * concat_ranges(
        0, piece_counts
    )
    ends = np.minimum(starts + PIECE_BYTES, np.repeat(words.ends, piece_counts))
    piece_offsets = sizes_to_offsets(piece_counts)
    pieces = Words(words.data, words.origins, starts, ends, piece_offsets[words.bounds])
    hashes = pieces.hashes()
    # Distinguish a word-initial piece from the same bytes inside a word.
    hashes[piece_offsets[:-1]] += np.uint64(1)
    tokens = np.insert(hashes, pieces.bounds[1:], _END_OF_TEXT)
    return tokens, pieces.bounds + np.arange(len(pieces.bounds))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, list[int]]:
    """Return a ``(toxic, text)`` sample and each class's document count before sampling."""
    labelled = (
        labels.groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    class_filters = F.col("toxic"), ~F.col("toxic")
    labelled, class_sizes = materialize_with_metrics(
        labelled, **dict(zip(_CLASSES, map(F.count_if, class_filters)))
    )
    toxic, ordinary = (
        labelled.filter(condition)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for condition in class_filters
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(toxic.union(ordinary), 2 * max_examples), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return materialize_to_parquet(examples.drop("doc_id"), "examples"), [
        class_sizes[name] for name in _CLASSES
    ]


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Count the distinct passages starting with each bigram, per class.

    Returns ``(history, word, toxic, ordinary)``.
    """

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            tokens, bounds = _hash_tokens(chunk["text"])
            sizes = np.diff(bounds)
            # Zero-pad between texts so that a passage cannot extend into the next text.
            positions = concat_ranges(
                bounds[:-1] + PASSAGE_TOKENS * np.arange(len(sizes)), sizes
            )
            padded = np.zeros(positions[-1] + 1, np.uint64)
            padded[positions] = tokens
            yield pa.record_batch(
                {
                    "history": np.roll(tokens, 1).view(np.int64),
                    "word": tokens.view(np.int64),
                    "passage": hash_ngrams(padded, PASSAGE_TOKENS - 1)[
                        positions
                    ].astype(np.int32),
                    "toxic": np.repeat(
                        chunk["toxic"].to_numpy(zero_copy_only=False), sizes
                    ),
                }
            )

    counts = (
        examples.mapInArrow(
            extract_bigrams, "history bigint, word bigint, passage int, toxic boolean"
        )
        .repartition("history", "word")
        .distinct()
        .groupBy("history", "word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("ordinary"),
        )
    )
    return materialize_to_parquet(counts, "pair-counts")


def _class_count_weight(baseline_rate: Column) -> Column:
    """Return the weight of class-specific versus pooled counts: zero unless significantly toxic."""
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    total = toxic + ordinary
    threshold = (
        LEAN_ODDS * baseline_rate / (LEAN_ODDS * baseline_rate + 1 - baseline_rate)
    )
    g_statistic = 2 * (
        toxic * F.log(toxic / (total * threshold))
        + ordinary * F.log(F.greatest(ordinary, F.lit(1)) / (total * (1 - threshold)))
    )
    is_significant = (toxic > total * threshold) & (g_statistic >= LEAN_EVIDENCE)
    return F.when(is_significant, total / (total + 1)).otherwise(0.0)


def _compute_class_counts(pairs: DataFrame) -> DataFrame:
    """Compute each bigram's per-class counts, on the pooled scale, and its discount fraction."""
    class_sums = [F.sum(name).alias(name) for name in _CLASSES]
    toxic, ordinary = (count or 0 for count in pairs.agg(*class_sums).first())
    overall_rate = F.lit((toxic + 1) / (toxic + ordinary + 2))
    pooled_count = F.col("toxic") + F.col("ordinary")
    words = (
        pairs.groupBy("word")
        .agg(*class_sums)
        .withColumn("trust", _class_count_weight(overall_rate))
    )
    toxic_words, count = materialize_with_count(words.filter(F.col("trust") > 0))
    smoothed_rate = (F.col("toxic") + overall_rate) / (pooled_count + 1)
    histories = toxic_words.select(
        F.col("word").alias("history"), smoothed_rate.alias("share")
    )

    # Use the history's toxic rate as the baseline: anything after a toxic word is in toxic texts.
    baseline_rate = F.coalesce("share", overall_rate)
    weight = F.greatest("trust", _class_count_weight(baseline_rate))
    interpolated_counts = [
        (weight * F.col(name) / class_rate + (1 - weight) * pooled_count).alias(name)
        for name, class_rate in zip(_CLASSES, (baseline_rate, 1 - baseline_rate))
    ]
    discount_fraction = F.when(
        pooled_count >= KEPT_PAIR_COUNT, DISCOUNT / pooled_count
    ).otherwise(1.0)
    return (
        pairs.join(
            broadcast_if_small(toxic_words.select("word", "trust"), count),
            "word",
            "left",
        )
        .join(broadcast_if_small(histories, count), "history", "left")
        .select(
            "history", "word", *interpolated_counts, discount_fraction.alias("released")
        )
    )


def _fit_kneser_ney(pairs: DataFrame) -> tuple[ModelShards, _KneserNeyScorer]:
    """Fit interpolated Kneser-Ney, building the lower order from the mass removed by discounting."""
    counts = _compute_class_counts(pairs)
    backoff_mass = {name: F.sum(F.col(name) * F.col("released")) for name in _CLASSES}
    words, word_metrics = materialize_with_metrics(
        counts.groupBy("word").agg(
            *[backoff_mass[name].alias(name) for name in _CLASSES]
        ),
        words=F.count("*"),
        **{name: F.sum(name) for name in _CLASSES},
    )
    histories, history_metrics = materialize_with_metrics(
        counts.groupBy("history").agg(
            *[F.sum(name).alias(f"{name}_total") for name in _CLASSES],
            *[
                (backoff_mass[name] / F.sum(name)).alias(f"{name}_backoff")
                for name in _CLASSES
            ],
            F.count_if(F.col("released") < 1).alias("kept"),
        ),
        rows=F.count("*"),
        kept=F.sum("kept"),
    )

    @F.arrow_udf("bigint")
    def hash_bigram(history: pa.Array, word: pa.Array) -> pa.Array:
        hashes = (column.to_numpy().view(np.uint64) for column in (history, word))
        return pa.array(extend(*hashes).view(np.int64))

    bigram_probs = [
        F.col(name) * (1 - F.col("released")) / F.col(f"{name}_total")
        for name in _CLASSES
    ]
    bigram_entries = (
        counts.filter(F.col("released") < 1)
        .join(broadcast_if_small(histories, history_metrics["rows"]), "history")
        .select(hash_bigram("history", "word"), *bigram_probs, F.lit(1.0), F.lit(1.0))
    )
    unigram_entries = words.join(histories, F.col("word") == F.col("history"))
    entries = unigram_entries.select(F.col("word").alias("key"), *_VALUES).union(
        bigram_entries
    )
    shards = _build_model_shards(
        entries, (word_metrics["words"] + history_metrics["kept"]) // SHARD_ENTRIES + 1
    )
    smoothing_mass = DISCOUNT * (word_metrics["words"] + 1)
    return shards, _KneserNeyScorer(
        (
            word_metrics["toxic"] + smoothing_mass,
            word_metrics["ordinary"] + smoothing_mass,
        )
    )


def _build_model_shards(entries: DataFrame, count: int) -> ModelShards:
    def serialize_shard(table: pa.Table) -> pa.Table:
        order = np.argsort(table["key"].to_numpy().view(np.uint64))
        content = b"".join(
            table[name].to_numpy()[order].tobytes() for name in ("key", *_VALUES)
        )
        return pa.table({"shard": table["shard"][:1], "content": [content]})

    shard = F.shiftright(F.shiftrightunsigned("key", 32) * count, 32).cast("int")
    grouped = entries.withColumn("shard", shard).groupBy("shard")
    return ModelShards.store(
        grouped.applyInArrow(serialize_shard, "shard int, content binary"), count
    )


def _calibrate(
    toxic: np.ndarray, margins: np.ndarray, class_sizes: list[int]
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, weighting classes by their size before sampling."""
    sample_sizes = toxic.sum(), (~toxic).sum()
    targets = np.where(
        toxic, (sample_sizes[0] + 1) / (sample_sizes[0] + 2), 1 / (sample_sizes[1] + 2)
    )
    weights = np.where(
        toxic, class_sizes[0] / sample_sizes[0], class_sizes[1] / sample_sizes[1]
    ) / sum(class_sizes)
    design_matrix = np.stack([margins, np.ones_like(margins)], axis=1)

    def log_loss(coefs: np.ndarray) -> float:
        logits = design_matrix @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ coefs))
        hessian = design_matrix.T * (weights * probs * (1 - probs)) @ design_matrix
        gradient = design_matrix.T @ (weights * (probs - targets))
        step = np.linalg.solve(hessian + 1e-12 * np.eye(2), gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=log_loss)
    return float(coefs[0]), float(coefs[1])
