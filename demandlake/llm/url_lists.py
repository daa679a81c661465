"""Classify URLs against a rule table of any size, such as a public blocklist.

A single automaton for a million rules would be slow for every URL. However, a rule can only match hosts that end in
its literal domain suffix, which serves as its routing key (``route``). Rules are sharded into small automata by that
key, and each URL is checked only against the shards for its host's suffixes. Rules whose host ends in a wildcard have
an empty routing key and are checked for every URL.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.columns import unique_column_name, with_struct_fields
from demandlake.llm.url_rules import (
    ALLOW,
    BLOCK,
    RuleSet,
    UrlRule,
    ascii_lower,
    canonical_url,
    with_host_and_path,
)
from demandlake.operators.joins import (
    TILE_KEYS,
    replicate_to_tiles,
    join_lookup,
    repartition_across_cores,
)
from demandlake.scratch import materialize

MAX_RULES_PER_AUTOMATON = 200
URLS_PER_TILE = 100_000

_LITERAL_SUFFIX_PATTERN = r"(?:^|\.)([^*?\\]*)\z"


def _add_routing_key(rules: DataFrame) -> DataFrame:
    defaults = {"path": F.lit(""), "priority": F.lit(0)}
    filled = {
        name: F.coalesce(name, default) if name in rules.columns else default
        for name, default in defaults.items()
    }
    routing_key = F.regexp_extract(
        ascii_lower(F.col("host")), _LITERAL_SUFFIX_PATTERN, 1
    ).alias("route")
    return (
        rules.withColumns(filled)
        .where("host IS NOT NULL")
        .select("verdict", "host", *defaults, routing_key)
        .distinct()
    )


def _evaluate_rules(urls: pa.Table, rules: pa.Table) -> pa.Table:
    url_array = urls["url"].combine_chunks()
    tile_rules = [
        UrlRule(**rule)
        for rule in rules.select(["verdict", "host", "path", "priority"]).to_pylist()
    ]
    return (
        pa.Table.from_struct_array(RuleSet(tile_rules, ALLOW).decide(url_array))
        .append_column("url", url_array)
        .drop_null()
    )


def _decisions(
    urls: DataFrame, rules: DataFrame, automaton_rules: int, tile_urls: int
) -> DataFrame:
    """Return the highest-precedence ``decision`` for each distinct canonical ``url`` that matches a rule."""
    n_rules, max_labels = rules.agg(
        F.count("*"), F.max(F.size(F.split("route", r"\.")))
    ).first()
    shard = F.when(F.col("route") == "", -1).otherwise(
        F.pmod(F.xxhash64("route"), n_rules // automaton_rules + 1)
    )
    host_suffixes = [
        F.substring_index("host", ".", -n) for n in range((max_labels or 0) + 1)
    ]
    routes = urls.select(
        "url", F.explode(F.array_distinct(F.array(host_suffixes))).alias("route")
    )
    matched_routes = join_lookup(
        routes, rules.select("route").distinct(), ["route"], "semi"
    )
    sharded_urls = materialize(matched_routes.select("url", shard.alias("shard")))
    rules = rules.withColumn("shard", shard)

    def count_slices(df: DataFrame, side: str, slice_size: int) -> DataFrame:
        return df.groupBy("shard").agg(
            F.ceil(F.count("*") / slice_size).alias(f"slices_{side}")
        )

    slice_counts = materialize(
        count_slices(sharded_urls, "a", tile_urls).join(
            count_slices(rules, "b", 2 * automaton_rules), "shard"
        )
    )

    def group_by_tile(df: DataFrame, side: str):
        tiles = replicate_to_tiles(
            join_lookup(df, slice_counts, ["shard"]), side, F.xxhash64(*df.columns)
        )
        return repartition_across_cores(tiles, "shard", *TILE_KEYS).groupBy(
            "shard", *TILE_KEYS
        )

    cogrouped = group_by_tile(sharded_urls, "a").cogroup(group_by_tile(rules, "b"))
    precedence = F.struct(
        -F.col("priority").cast("long"),
        -F.length("rule"),
        F.col("verdict") != BLOCK,
        "rule",
    )
    return (
        cogrouped.applyInArrow(
            _evaluate_rules, "rule string, priority int, verdict string, url binary"
        )
        .groupBy("url")
        .agg(
            F.min_by(F.struct("rule", "priority", "verdict"), precedence).alias(
                "decision"
            )
        )
    )


def classify_urls_by_table(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    normalize: bool = True,
    automaton_rules: int = MAX_RULES_PER_AUTOMATON,
    tile_urls: int = URLS_PER_TILE,
) -> DataFrame:
    """Classify URLs like ``classify_urls``, using a rule table with the fields of ``UrlRule``.

    ``path`` and ``priority`` may be null or missing. Rules with a null host are ignored, and duplicate rules count
    once. Edge cases in ``pages`` are handled as in ``classify_urls``. To limit skew, a site with many URLs or rules is
    split into tasks sized by ``tile_urls`` and ``automaton_rules``; neither setting affects the result.
    """
    parsed = with_host_and_path(pages, normalize)
    url_col, decision_col = (
        unique_column_name(parsed, name) for name in ("canonical", "decision")
    )
    urls = parsed.select(canonical_url().alias("url"), "host").distinct()
    decisions = materialize(
        _decisions(
            urls, materialize(_add_routing_key(rules)), automaton_rules, tile_urls
        ).toDF(url_col, decision_col)
    )
    classified = with_struct_fields(
        join_lookup(
            parsed.withColumn(url_col, canonical_url()), decisions, [url_col], "left"
        ),
        F.col(decision_col),
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default))).drop(
        url_col, decision_col
    )
