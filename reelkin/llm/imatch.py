"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

Each text is reduced to its distinct terms with mid-range inverse document frequency (IDF), which
excludes both stop words and rare noise. The sorted terms are hashed once for the full lexicon and
once per random subset, so an edit only changes the digests of subsets containing an edited term.

Subsets form nested chains, each sampling half of the previous subset. Large subsets tolerate
small edits and small subsets tolerate large edits, regardless of text length.

Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import broadcast_if_small
from reelkin.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Number of subsets per chain. The last subset contains about 1/4096 of the lexicon.
CHAIN_LENGTH = 12


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the lowercase alphanumeric terms used to build fingerprints."""

    terms: DataFrame
    size: int

    @classmethod
    def fit(
        cls, documents: DataFrame, min_idf: float = 2.0, max_idf: float = 8.0
    ) -> "Lexicon":
        """Build a lexicon of terms with ``min_idf <= ln(rows / rows with the term) <= max_idf``.

        All rows are counted, including duplicates and rows with null text. The lexicon size is
        bounded by ``exp(max_idf)`` times the mean number of distinct terms per text, so it does
        not grow with the corpus.

        A large cluster of exact or near duplicates pushes its shared terms below ``min_idf``, so
        such terms are dropped only if they also fall below it in the remaining documents.
        """
        idf = F.log(F.lit(documents.count()) / F.col("count"))
        doc_freqs = (
            documents.select(F.explode(_distinct_terms()).alias("term"))
            .groupBy(_key())
            .count()
        )
        candidate_terms = materialize(doc_freqs.filter(idf <= max_idf))
        stop_words = _find_stop_words(
            documents, candidate_terms.filter(idf < min_idf), min_idf
        )
        terms = candidate_terms.select("key").join(
            F.broadcast(stop_words), "key", "left_anti"
        )
        return cls(*materialize_with_count(terms))

    def fingerprint(
        self, documents: DataFrame, keys: Sequence[str] = ("doc_id",), chains: int = 8
    ) -> DataFrame:
        """Return ``keys``, ``text_sha256``, ``n_terms`` and ``fingerprint`` for each document.

        A fingerprint is a dash-separated list of hex digests: one for all the text's lexicon terms,
        then one per subset containing any of them. A text with no lexicon terms falls back to its
        SHA-256, so it matches only exact duplicates.

        Null text is treated as empty. Rows are deduplicated on keys and text, and null keys are
        kept. Other columns are ignored. Input already partitioned by a key is not reshuffled.
        """
        key_aliases = [f"key_{i}" for i in range(len(keys))]
        tokenized = documents.select(
            *[F.col(key).alias(name) for key, name in zip(keys, key_aliases)],
            F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
            _distinct_terms().alias("terms"),
        )
        lexicon = broadcast_if_small(
            self.terms.select(F.col("key").alias("known")), self.size
        )
        # Always keep the first term so that every text retains at least one row.
        is_known_or_first = F.col("known").isNotNull() | (
            F.coalesce("place", F.lit(0)) == 0
        )
        doc_terms = (
            tokenized.select(
                *key_aliases,
                "text_sha256",
                F.posexplode_outer("terms").alias("place", "term"),
            )
            .join(lexicon, F.xxhash64("term") == F.col("known"), "left")
            .filter(is_known_or_first)
            .groupBy("text_sha256", *key_aliases)
            .agg(F.sort_array(F.array_distinct(F.collect_list("known"))).alias("terms"))
        )
        digests = F.array_join(_compute_digests(F.col("terms"), chains), "-")
        term_count = F.size("terms")
        fingerprint = F.when(term_count > 0, F.lower(digests)).otherwise(
            F.col("text_sha256")
        )
        result = doc_terms.select(
            *key_aliases, "text_sha256", term_count, fingerprint.alias("fingerprint")
        )
        return result.toDF(*keys, "text_sha256", "n_terms", "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of digests two fingerprints share, from 0 (none) to 1 (identical)."""
    left_digests, right_digests = (
        F.array_distinct(F.split(side, "-")) for side in (left, right)
    )
    return F.size(F.array_intersect(left_digests, right_digests)) / F.greatest(
        F.size(left_digests), F.size(right_digests)
    )


def _distinct_terms() -> Column:
    words = F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_remove(F.array_distinct(words), "")


def _key() -> Column:
    return F.xxhash64("term").alias("key")


def _find_stop_words(
    documents: DataFrame, frequent_terms: DataFrame, min_idf: float
) -> DataFrame:
    """Return terms that remain frequent after excluding texts made mostly of frequent terms.

    This excludes every large duplicate cluster, regardless of its share of the rows. The number
    of frequent terms is at most ``exp(min_idf)`` times the mean number of terms per text.
    """
    frequent_lookup = F.broadcast(
        frequent_terms.agg(F.collect_list("key").alias("frequent"))
    )
    term_hashes = F.coalesce(
        F.transform(_distinct_terms(), lambda term: F.xxhash64(term)), F.array()
    )
    frequent_in_doc = F.array_intersect("keys", "frequent")
    doc_freqs = (
        documents.select(term_hashes.alias("keys"))
        .join(frequent_lookup, 2 * F.size(frequent_in_doc) <= F.size("keys"))
        # Append a null sentinel to each document so that its count gives the document total.
        .select(
            F.explode(
                F.array_append(frequent_in_doc, F.lit(None).cast("bigint"))
            ).alias("key")
        )
        .groupBy("key")
        .count()
    )
    doc_freqs, metrics = materialize_with_metrics(
        doc_freqs, F.isnotnull("key"), rows=F.max("count")
    )
    return doc_freqs.filter(
        F.log(F.lit(metrics["rows"]) / F.col("count")) < min_idf
    ).select("key")


def _compute_digests(terms: Column, chains: int) -> Column:
    """Return a 64-bit digest of all sorted terms, then a 32-bit digest per non-empty subset."""

    def append_subsample(acc: Column, subset_id: Column) -> Column:
        sampled_terms = F.filter(
            F.element_at(acc, -1), lambda term: F.xxhash64(subset_id, term) < 0
        )
        return F.concat(acc, F.array(sampled_terms))

    def compute_chain_digests(chain_id: Column) -> Column:
        subset_ids = F.sequence(
            chain_id * CHAIN_LENGTH, (chain_id + 1) * CHAIN_LENGTH - 1
        )
        subsets = F.slice(
            F.aggregate(subset_ids, F.array(terms), append_subsample), 2, CHAIN_LENGTH
        )
        return F.transform(
            F.filter(subsets, lambda subset: F.size(subset) > 0),
            lambda subset, level: F.hex(
                F.shiftrightunsigned(F.xxhash64(chain_id, level, subset), 32)
            ),
        )

    chain_ids = F.slice(F.sequence(F.lit(0), F.lit(chains)), 1, chains)
    full_digest = F.array(F.hex(F.xxhash64(terms)))
    return F.concat(
        full_digest, F.flatten(F.transform(chain_ids, compute_chain_digests))
    )
