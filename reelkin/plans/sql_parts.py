"""Shared CTEs and subqueries used to build each query's DuckDB SQL."""

from reelkin.functions.hashing import DEFAULT_FEATURE_COUNT
from reelkin.plans.inputs import CUTOFF

CUTOFF_TIME = f"TIMESTAMPTZ '{CUTOFF.isoformat()}'"
VALID_WATCHES = "(FROM watches WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"
TIMESTAMPED_WATCHES = f"(FROM {VALID_WATCHES} WHERE watched_at IS NOT NULL)"
REQUESTING_USERS = "(SELECT DISTINCT user_id FROM rec_requests)"

PARSED_LINES = r"""
tokens AS (SELECT *, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS t FROM watch_lines),
parsed AS (
    SELECT line_id, file_name, line,
        TRY_CAST(t[1] AS BIGINT) AS user_id, TRY_CAST(t[2] AS BIGINT) AS movie_id,
        CASE WHEN len(t) = 0 THEN 'blank'
            WHEN len(t) <> 2 THEN 'token_count'
            WHEN NOT regexp_full_match(t[1] || ' ' || t[2], '[+-]?[0-9]+ [+-]?[0-9]+')
                THEN 'not_integer'
            WHEN user_id IS NULL OR movie_id IS NULL THEN 'out_of_range' END AS reason
    FROM tokens),
valid_lines AS (FROM parsed WHERE reason IS NULL)"""

VECTOR_ENTRIES = """
usable AS (
    FROM (SELECT user_id, features.type AS form, features.size AS size,
        features.indices AS places, features.values AS numbers FROM user_vectors)
    WHERE len(list_filter(numbers, lambda x: isfinite(x))) = len(numbers)
        AND (form = 1 OR form = 0 AND len(places) = len(numbers) AND places
            = list_sort(list_distinct(list_filter(places, lambda i: i >= 0 AND i < size))))),
entries AS (
    SELECT user_id, (CASE form WHEN 1 THEN i - 1 ELSE places[i] END)::INT AS feature_index, weight
    FROM (SELECT user_id, form, places, unnest(numbers) AS weight,
        generate_subscripts(numbers, 1) AS i FROM usable)
    WHERE weight <> 0)"""

MOVIE_STATS = """
audiences AS (
    SELECT movie_id, count(*) AS viewers, sum(plays)::BIGINT AS watch_count
    FROM cells GROUP BY 1)"""


def cells(watches: str = VALID_WATCHES) -> str:
    """Build the ``cells(user_id, movie_id, plays)`` and ``corpus(m)`` CTEs."""
    return f"""
cells AS (SELECT user_id, movie_id, count(*) AS plays FROM {watches} GROUP BY ALL),
corpus AS (SELECT count(DISTINCT user_id) AS m FROM cells)"""


def buckets(movies: str, feature_count: int = DEFAULT_FEATURE_COUNT) -> str:
    """Build a ``(movie_id, bucket)`` subquery using MurmurHash3 x86_32 with seed 42."""

    def mul_add32(value: str, factor: int, addend: int = 0) -> str:
        return f"((({value}) * {factor} + {addend}) % {2**32})"

    def rotl32(value: str, bits: int) -> str:
        return f"({mul_add32(value, 2**bits)} + (({value}) >> {32 - bits}))"

    def mix_block(block: str) -> str:
        mixed = mul_add32(rotl32(mul_add32(block, 0xCC9E2D51), 15), 0x1B873593)
        return mul_add32(rotl32(f"xor(h, {mixed})", 13), 5, 0xE6546B64)

    unsigned_id = f"(movie_id::HUGEINT + {2**64}) % {2**64}"
    query = f"SELECT DISTINCT movie_id, {unsigned_id} AS bits, 42::HUGEINT AS h FROM {movies}"
    for step in (
        mix_block(f"bits % {2**32}"),
        f"xor({mix_block('bits >> 32')}, 8)",
        mul_add32("xor(h, h >> 16)", 0x85EBCA6B),
        mul_add32("xor(h, h >> 13)", 0xC2B2AE35),
        "xor(h, h >> 16)",
        f"((h - (h >> 31) * {2**32}) % {feature_count} + {feature_count}) % {feature_count}",
    ):
        query = f"SELECT movie_id, bits, {step} AS h\nFROM ({query})"
    return f"(SELECT movie_id, h::INT AS bucket FROM ({query}))"


def l2_normalize(entries: str, owner: str) -> str:
    """Build a subquery of non-zero entries, L2-normalising ``weight`` per ``owner`` as ``unit``."""
    return f"""(
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY {owner})) AS unit
    FROM {entries} WHERE weight <> 0)"""


def model(
    watches: str = VALID_WATCHES, feature_count: int = DEFAULT_FEATURE_COUNT
) -> str:
    """Build the ``cells``, ``corpus``, ``tf``, ``df``, ``features`` and ``units`` CTEs."""
    return f"""{cells(watches)},
tf AS (
    SELECT user_id, bucket, sum(plays)::BIGINT AS tf
    FROM cells JOIN {buckets("cells", feature_count)} USING (movie_id) GROUP BY ALL),
df AS (SELECT bucket, count(*) AS doc_freq FROM tf GROUP BY 1),
features AS (
    SELECT user_id, bucket, tf, tf * ln((m + 1) / (doc_freq + 1)) AS weight
    FROM tf JOIN df USING (bucket), corpus),
units AS {l2_normalize("features", "user_id")}"""


def cosines(
    users: str = "cells", unit_vectors: str = "units", cte_name: str = "cosines"
) -> str:
    """Build a ``(user_id, neighbour_id, cosine)`` similarity CTE for the given users."""
    return f"""
{cte_name} AS (
    SELECT a.user_id, b.user_id AS neighbour_id, sum(a.unit * b.unit) AS cosine
    FROM {unit_vectors} a JOIN {unit_vectors} b USING (bucket)
    WHERE a.user_id <> b.user_id AND a.user_id IN (SELECT user_id FROM {users})
    GROUP BY ALL HAVING cosine > 0)"""


def scores(neighbours: str = "cosines", owner: str = "user_id") -> str:
    """Build the ``scores(owner, movie_id, score)`` CTE."""
    return f"""
scores AS (
    SELECT n.{owner}, movie_id, sum(cosine * plays) AS score
    FROM {neighbours} n JOIN cells ON cells.user_id = n.neighbour_id GROUP BY ALL)"""


def ranked(
    relation: str = "scores",
    owner: str = "user_id",
    score_col: str = "score",
    tiebreak_col: str = "movie_id",
    k: int | None = 5,
    places: int = 6,
) -> str:
    """Build a subquery of the top ``k`` rows per ``owner`` (all if None), with their ``rank``."""
    window_spec = f"PARTITION BY {owner} ORDER BY round({score_col}, {places}) DESC, {tiebreak_col}"
    qualify = "" if k is None else f"QUALIFY rank <= {k}"
    return f"(SELECT *, (row_number() OVER ({window_spec}))::INT AS rank FROM {relation} {qualify})"


UNSEEN_SCORES = "(FROM scores ANTI JOIN cells USING (user_id, movie_id))"
ALL_USER_SCORES = f"{model()}, {cosines()}, {scores()}"
REQUESTING_USER_SCORES = f"{model()}, {cosines(REQUESTING_USERS)}, {scores()}"

BASKET_SCORES = f"""{model()},
basket_movies AS (
    FROM (SELECT basket_id, unnest(movie_ids) AS movie_id FROM new_baskets)
    WHERE movie_id IS NOT NULL),
basket_features AS (
    SELECT basket_id, bucket, tf, tf * ln((m + 1) / (coalesce(doc_freq, 0) + 1)) AS weight
    FROM (SELECT basket_id, bucket, count(*) AS tf
        FROM basket_movies JOIN {buckets("basket_movies")} USING (movie_id) GROUP BY ALL)
    LEFT JOIN df USING (bucket), corpus),
basket_cosines AS (
    SELECT basket_id, user_id AS neighbour_id, sum(a.unit * b.unit) AS cosine
    FROM {l2_normalize("basket_features", "basket_id")} a JOIN units b USING (bucket) GROUP BY ALL),
{scores("basket_cosines", "basket_id")}"""
