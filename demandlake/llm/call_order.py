"""Topologically sort tool calls by their dependencies, within a turn and across a whole conversation.

A call is a ``node``, identified by conversation, turn and step. A call that depends, directly or transitively, on a
call in a later turn is deferred to the latest such turn, which is then re-sorted. No task holds a whole conversation.
"""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from demandlake.operators.joins import join_lookup
from demandlake.scratch import materialize

_CALL_STEPS_TYPE = pa.list_(pa.struct({"step": pa.int64(), "circular": pa.bool_()}))


def topological_order(dependencies: list[set[int]]) -> list[int]:
    """Sort nodes with Kahn's algorithm, lowest ready index first. Nodes in or downstream of a cycle are omitted."""
    dependents = defaultdict(list)
    in_degree = [len(deps) for deps in dependencies]
    for node, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(node)
    ready = [node for node, degree in enumerate(in_degree) if degree == 0]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if in_degree[node] == 0:
                heapq.heappush(ready, node)
    return order


def assign_call_steps(dependencies: list[set[int]]) -> list[tuple[int, bool]]:
    """Return each call's odd-numbered step in its turn, and whether a cycle blocks it. Blocked calls come last."""
    order = topological_order(dependencies)
    ranks = {
        node: rank
        for rank, node in enumerate(
            order + sorted(set(range(len(dependencies))).difference(order))
        )
    }
    return [
        (2 * ranks[node] + 1, ranks[node] >= len(order))
        for node in range(len(dependencies))
    ]


def _find_deferred_calls(edges: DataFrame) -> DataFrame:
    """Return each deferred call with its target turn in ``until``. Each iteration propagates one dependency hop."""

    def get_latest_deferrals(candidates: DataFrame) -> DataFrame:
        deferrals = candidates.where("struct(until AS turn) > struct(node.turn)")
        return deferrals.groupBy("node").agg(F.max("until").alias("until"))

    deferred = changed = materialize(
        get_latest_deferrals(edges.selectExpr("node", "need.turn AS until"))
    )
    while not changed.isEmpty():
        propagated = get_latest_deferrals(
            join_lookup(edges, changed.withColumnRenamed("node", "need"), ["need"])
        )
        joined = propagated.join(
            deferred.withColumnRenamed("until", "so_far"), "node", "left"
        )
        changed = materialize(
            joined.where("so_far IS NULL OR until > so_far").drop("so_far")
        )
        deferred = (
            deferred
            if changed.isEmpty()
            else materialize(get_latest_deferrals(deferred.union(changed)))
        )
    return deferred


def _sort_calls_per_turn(turns: pa.Array) -> pa.Array:
    def assign_turn_steps(calls: list[dict]) -> list[tuple[int, bool]]:
        node_index = {tuple(call["node"].values()): i for i, call in enumerate(calls)}
        dependencies = [
            {tuple(dep.values()) for dep in call["needs"]} for call in calls
        ]
        return assign_call_steps(
            [
                {node_index[dep] for dep in deps if dep in node_index}
                for deps in dependencies
            ]
        )

    return pa.array(map(assign_turn_steps, turns.to_pylist()), _CALL_STEPS_TYPE)


def compute_call_moves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``move`` (``turn``, ``step``, ``circular``) of each ``node`` in a turn that receives a deferred call.

    ``edges`` is a materialized table of each ``node`` and its dependency, ``need``. The result is also materialized.
    """
    deferred = _find_deferred_calls(edges)
    target_turn = F.struct(
        "node.conv_id", F.coalesce("until", "node.turn").alias("turn")
    ).alias("home")
    all_calls = join_lookup(
        nodes.unionByName(edges, allowMissingColumns=True), deferred, ["node"], "left"
    )
    sorted_turns = (
        join_lookup(
            all_calls.select("node", "need", target_turn),
            deferred.select(target_turn),
            ["home"],
            "semi",
        )
        .groupBy("home", "node")
        .agg(F.collect_set("need").alias("needs"))
        .groupBy("home")
        .agg(F.sort_array(F.collect_list(F.struct("node", "needs"))).alias("calls"))
        .withColumn(
            "places",
            F.arrow_udf(_sort_calls_per_turn, from_arrow_type(_CALL_STEPS_TYPE))(
                "calls"
            ),
        )
        .select("home", F.inline_outer(F.arrays_zip("calls", "places")))
    )
    return materialize(
        sorted_turns.selectExpr(
            "calls.node", "struct(home.turn, places.step, places.circular) AS move"
        )
    )
