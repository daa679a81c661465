"""Content-based product similarity: exact top-k cosine search over TF-IDF vectors of product profiles.

Terms such as 'low' occur in a third of all profiles, so a self-join on every shared term would approach a
cross join. Instead, the search starts with each product's rarest terms and probes more frequent ones only
while they can still improve its top-k results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.operators.joins import join_lookup, repartition_across_cores
from demandlake.operators.products import ATTRIBUTE_COLUMNS, LABEL_COLUMNS
from demandlake.operators.purchases import CLUSTER_COLUMN, PRODUCT_KEYS
from demandlake.scratch import materialize

# A term is a run of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Posting lists longer than this are pruned to the profiles that can enter the top k through that term.
MAX_POSTINGS = 256

# Allows for rounding error when similarities are compared with a bound.
BOUND_TOLERANCE = 1e-8

PROFILE_KEYS = [*PRODUCT_KEYS, *ATTRIBUTE_COLUMNS]
TERM_KEYS = [CLUSTER_COLUMN, "term"]


def compute_tfidf_weights(
    profiles: DataFrame, stop_words: DataFrame | None
) -> DataFrame:
    """Compute the smoothed, L2-normalized TF-IDF ``weight`` for each profile and term.

    Each row also has the term frequency (``count``), the number of profiles and products containing the term
    (``n_profiles``, ``n_products``), and the profile's L2 norm before normalization (``length``).
    """
    profiles = materialize(profiles)
    text = F.lower(F.concat_ws(" ", *ATTRIBUTE_COLUMNS, *LABEL_COLUMNS))
    tokens = F.explode(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0))
    terms = repartition_across_cores(profiles, *PROFILE_KEYS).select(
        *PROFILE_KEYS, tokens.alias("term")
    )
    if stop_words is not None:
        terms = terms.join(
            stop_words.select(F.col("word").alias("term")), "term", "anti"
        )
    term_counts = terms.groupBy(*PROFILE_KEYS, "term").count()
    cluster_sizes = F.broadcast(
        profiles.groupBy(CLUSTER_COLUMN).agg(F.count("*").alias("all_profiles"))
    )
    vocabulary = (
        term_counts.groupBy(*TERM_KEYS)
        .agg(
            F.count("*").alias("n_profiles"),
            F.count_distinct("name_clean").alias("n_products"),
        )
        .join(cluster_sizes, CLUSTER_COLUMN)
    )
    raw_weight = F.expr("count * (ln((1 + all_profiles) / (1 + n_profiles)) + 1)")
    return (
        join_lookup(term_counts, vocabulary, TERM_KEYS, costly=True)
        .withColumn(
            "length",
            F.sqrt(
                F.sum(raw_weight * raw_weight).over(Window.partitionBy(*PROFILE_KEYS))
            ),
        )
        .withColumn("weight", raw_weight / F.col("length"))
        .drop("all_profiles")
    )


def _vectors(weights: DataFrame) -> DataFrame:
    """Return one row per profile with an ID, its ``terms`` (rarest first) and a term-to-weight map, ``vector``.

    ``reach`` is the suffix norm: the L2 norm of the vector from that term onward. The cosine of two profiles is
    at most the product of their suffix norms at their rarest shared term. IDs are stable only once materialized.
    """
    suffix_window = Window.partitionBy(*PROFILE_KEYS).orderBy(
        F.desc("n_profiles"), F.desc("term")
    )
    entry = F.struct("n_profiles", "term", "n_products", "count", "weight", "reach")
    return (
        weights.withColumn(
            "reach", F.sqrt(F.sum(F.col("weight") ** 2).over(suffix_window))
        )
        .groupBy(*PROFILE_KEYS)
        .agg(
            F.sort_array(F.collect_list(entry)).alias("terms"),
            F.round(F.max("length"), 9).alias("length"),
        )
        .withColumn("vector", F.map_from_arrays("terms.term", "terms.weight"))
        .withColumn("profile_id", F.monotonically_increasing_id())
    )


def _top_n_per_group(
    rows: DataFrame, within: list[str], order_by: list[str], n: int = 1
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return rows.withColumn("place", rank).where(F.col("place") <= n)


def _build_inverted_index(
    vectors: DataFrame, max_depth: int, max_postings: int
) -> DataFrame:
    """Build the inverted index, keeping all postings for rare terms and the top ones per suffix for common terms.

    A profile's suffix (``theme``) is its terms from the indexed term onward. For a query that shares no rarer term
    with them, profiles with the same suffix differ only in norm, and the smallest norms score highest. A profile
    can therefore enter the top k through a common term only if its rank (``place``) is near the top. Site names
    never occur in the suffix of a more frequent term, so the posting list of a product type or category doesn't
    grow with the number of sites.
    """
    entries = vectors.select(
        *PRODUCT_KEYS, "profile_id", "length", "terms", F.posexplode("terms")
    ).select("*", "col.*")
    suffix = F.expr(
        "struct(slice(terms.term, pos + 1, size(terms)), slice(terms.count, pos + 1, size(terms)))"
    )
    is_common = F.col("n_profiles") > max_postings
    common = entries.where(is_common).select(
        *PRODUCT_KEYS, "term", "profile_id", "length", "reach", suffix.alias("theme")
    )
    best_per_product = _top_n_per_group(
        common, [*PRODUCT_KEYS, "theme"], ["length", "profile_id"]
    )
    pruned = _top_n_per_group(
        best_per_product,
        [CLUSTER_COLUMN, "theme"],
        ["length", "name_clean"],
        max_depth + 1,
    )
    columns = [
        *TERM_KEYS,
        "place",
        "name_clean AS neighbour",
        "profile_id AS other_id",
        "reach AS other_reach",
    ]
    return (
        entries.where(~is_common)
        .withColumn("place", F.lit(1))
        .selectExpr(columns)
        .union(pruned.selectExpr(columns))
    )


def _build_probes(vectors: DataFrame) -> DataFrame:
    """Explode query profiles into terms. ``opening`` flags the rarest terms needed to yield ``depth`` candidates."""
    prefix_length = F.array_position(
        F.transform("terms.n_products", lambda n: n > F.col("depth")), True
    )
    return (
        vectors.select(
            *PRODUCT_KEYS,
            "depth",
            "profile_id",
            prefix_length.alias("n_opening"),
            F.posexplode("terms")
        )
        .withColumn("opening", F.expr("n_opening = 0 OR pos < n_opening"))
        .select(
            *PRODUCT_KEYS, "depth", "profile_id", "opening", "col.term", "col.reach"
        )
    )


def _meet(probes: DataFrame, postings: DataFrame) -> DataFrame:
    return join_lookup(
        repartition_across_cores(probes, *PRODUCT_KEYS),
        postings,
        TERM_KEYS,
        salt_by="profile_id",
        costly=True,
    )


def _compute_cosine_similarities(
    probes: DataFrame, postings: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute cosine similarity to other products' indexed profiles that could meet the probe's ``floor`` threshold.

    Candidate pairs are generated as IDs, then filtered and deduplicated before the vectors are joined.
    """
    pairs = (
        _meet(probes, postings)
        .where(
            "name_clean != neighbour AND place <= depth + 1 AND reach * other_reach >= floor"
        )
        .select(*PRODUCT_KEYS, "depth", "profile_id", "neighbour", "other_id")
        .distinct()
    )
    neighbour_vectors = vectors.selectExpr("profile_id AS other_id", "vector AS other")
    joined = join_lookup(
        pairs, neighbour_vectors, ["other_id"], salt_by="profile_id", costly=True
    )
    joined = join_lookup(
        joined,
        vectors.select("profile_id", "vector"),
        ["profile_id"],
        salt_by="other_id",
    )
    cosine = F.expr(
        "aggregate(map_entries(vector), 0d, (sum, t) -> sum + t.value * nvl(other[t.key], 0))"
    )
    return joined.select(
        *PRODUCT_KEYS, "depth", "neighbour", cosine.alias("similarity")
    )


def _select_top_neighbours(scores: DataFrame, max_depth: int) -> DataFrame:
    rank_window = Window.partitionBy(*PRODUCT_KEYS).orderBy(
        F.desc("similarity"), "neighbour"
    )
    return (
        scores.groupBy(*PRODUCT_KEYS, "depth", "neighbour")
        .agg(F.round(F.max("similarity"), 9).alias("similarity"))
        .where("similarity > 0")
        .withColumn("neighbour_rank", F.row_number().over(rank_window))
        .where(
            (F.col("neighbour_rank") <= max_depth)
            & (F.col("neighbour_rank") <= F.col("depth"))
        )
    )


class ContentIndex:
    """Similarity search index over profile vectors. ``max_postings`` affects performance only, not results."""

    def __init__(
        self,
        profiles: DataFrame,
        stop_words: DataFrame | None,
        max_postings: int = MAX_POSTINGS,
    ):
        profiles = materialize(profiles)
        self._max_postings = max_postings
        self._first_profiles = _top_n_per_group(
            profiles, PRODUCT_KEYS, ATTRIBUTE_COLUMNS
        )
        self._vectors = materialize(
            _vectors(compute_tfidf_weights(profiles, stop_words))
        )

    def nearest_products(
        self, depth: int = 5, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Return the exact top ``depth`` neighbours of each product's first profile, breaking ties by name.

        Each neighbour is scored by its most similar profile. ``wanted`` restricts which products are queried: one
        row per cluster and ``name_clean``, each with its own ``depth``, which must not exceed the ``depth`` argument.
        """
        vectors = self._vectors
        queries = vectors.join(self._first_profiles, PROFILE_KEYS, "semi")
        queries = (
            queries.withColumn("depth", F.lit(depth))
            if wanted is None
            else queries.join(wanted, PRODUCT_KEYS)
        )
        probes = _build_probes(queries)
        postings = materialize(
            _build_inverted_index(vectors, depth, self._max_postings)
        )
        initial_probes = probes.where("opening").withColumn("floor", F.lit(0.0))
        initial_top_k = materialize(
            _select_top_neighbours(
                _compute_cosine_similarities(initial_probes, postings, vectors), depth
            )
        )

        kth_neighbours = initial_top_k.where("neighbour_rank = depth")
        thresholds = kth_neighbours.select(
            *PRODUCT_KEYS, (F.col("similarity") - BOUND_TOLERANCE).alias("floor")
        )
        max_suffix_norms = postings.groupBy(*TERM_KEYS).agg(
            F.max("other_reach").alias("longest_reach")
        )
        remaining = (
            probes.where("NOT opening")
            .join(thresholds, PRODUCT_KEYS, "left")
            .fillna(0.0, ["floor"])
        )
        viable_probes = join_lookup(remaining, max_suffix_norms, TERM_KEYS).where(
            "reach * longest_reach >= floor"
        )
        scores = _compute_cosine_similarities(
            viable_probes, postings, vectors
        ).unionByName(initial_top_k.drop("neighbour_rank"))
        return _select_top_neighbours(scores, depth).drop("depth")
