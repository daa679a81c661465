"""Convert chat logs with tool calls into ordered, validated messages in canonical JSON.

Logs record results in arrival order, often several turns after their calls, and a call may take another call's result
as an argument, written ``{"$result": "<call id>"}``. For training, each call must follow its dependencies, and each
result must immediately follow its call. Calls, results and references are hash-joined on conversation, call id and
turn, so no task holds an entire conversation and plain text turns are never shuffled.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from demandlake.llm import json_values
from demandlake.llm.call_order import assign_call_steps, compute_call_moves
from demandlake.operators.joins import join_lookup
from demandlake.operators.ranking import number_rows
from demandlake.scratch import materialize

REFERENCE_KEY = "$result"
MESSAGE_ORDER = ("turn", "step", "logged_turn", "json")

_POSITION_COLUMNS = ("conv_id", "turn", "step", "logged_turn")
_CALLS_TYPE = pa.list_(
    pa.struct(
        {
            "step": pa.int64(),
            "call_id": pa.string(),
            "tool": pa.string(),
            "json": pa.string(),
            "problems": pa.list_(pa.string()),
            "needs": pa.list_(pa.string()),
            "after": pa.list_(pa.int64()),
        }
    )
)


def _is_reference(value) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _collect_references(value) -> set[str]:
    if _is_reference(value):
        return {value[REFERENCE_KEY]}
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )
    return set().union(*map(_collect_references, children))


def _validate_call(call: dict, schemas: Mapping[str, dict]) -> dict:
    problems = [] if call["name"] in schemas else ["unknown_tool"]
    try:
        arguments = json_values.parse_strict_json(call["arguments"] or "{}")
        violations = json_values.iter_violations(
            arguments, schemas.get(call["name"], True), _is_reference
        )
        problems += [f"bad_argument {violation}" for violation in violations]
    except ValueError:
        arguments = call["arguments"]
        problems.append("unreadable_arguments")
    message = json_values.canonical(
        {"role": "assistant", "tool_call": call | {"arguments": arguments}}
    )
    referenced_ids = _collect_references(arguments)
    return {
        "call_id": call["id"],
        "tool": call["name"],
        "json": message,
        "problems": problems,
        "needs": referenced_ids,
    }


def _validate_and_order_calls(
    calls: list[dict], schemas: Mapping[str, dict]
) -> list[dict]:
    """Validate the calls in one turn and assign each a step.

    ``after`` lists the steps a call depends on within the turn; ``needs`` lists the ids to resolve in other turns.
    """
    calls = [_validate_call(call, schemas) for call in calls]
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    local_deps = [
        {index_by_id[ref_id] for ref_id in call["needs"] if ref_id in index_by_id}
        for call in calls
    ]
    steps = assign_call_steps(local_deps)
    for call, (step, is_circular), deps in zip(calls, steps, local_deps):
        call["problems"] += ["circular_reference"] * is_circular
        call |= {
            "step": step,
            "needs": sorted(call["needs"] - set(index_by_id)),
            "after": [steps[i][0] for i in deps],
        }
    return calls


def _explode_calls(turns: DataFrame, schemas: Mapping[str, dict]) -> DataFrame:
    def order_calls(call_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _validate_and_order_calls(calls, schemas)
                for calls in call_lists.to_pylist()
            ],
            _CALLS_TYPE,
        )

    def select_call_fields(call: Column) -> Column:
        return F.struct(
            *(call[name].alias(name) for name in ("id", "name", "arguments"))
        )

    ordered_calls = F.arrow_udf(order_calls, from_arrow_type(_CALLS_TYPE))(
        F.transform("tool_calls", select_call_fields)
    )
    turns_with_calls = turns.where(F.size("tool_calls") > 0).select(
        "conv_id", "turn", ordered_calls.alias("calls")
    )
    return turns_with_calls.select("conv_id", "turn", F.inline_outer("calls"))


def _to_json(**fields: Column) -> Column:
    def serialize(rows: pa.Array) -> pa.Array:
        return pa.array(map(json_values.canonical, rows.to_pylist()), pa.string())

    return F.arrow_udf(serialize, "string")(
        F.struct(*(column.alias(name) for name, column in fields.items()))
    )


def _collect_problems(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _node_key(name: str, turn: str = "turn", step: str = "step") -> Column:
    return F.struct(
        "conv_id", F.col(turn).alias("turn"), F.col(step).alias("step")
    ).alias(name)


def _with_call_links(
    calls: DataFrame, results: DataFrame, references: DataFrame
) -> list[DataFrame]:
    """Add ``linked`` (the call that the row's id resolves to as of its turn), ``n_results`` (that call's result count)
    and ``n_calls`` (the number of calls with that id in the turn). A null id has no link and zero counts.

    Each input is joined to one summary row per id and turn, so heavily reused ids cause no join fan-out.
    """
    join_key = F.struct("conv_id", "call_id", "turn").alias("mention")
    call = F.struct("turn", "step", "tool").alias("call")
    has_id = F.isnotnull("mention.call_id")
    id_columns = ["mention.conv_id", "mention.call_id"]
    window = Window.partitionBy(*id_columns).orderBy("mention.turn")
    latest_call = F.last("first_call", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    earliest_call = F.min("first_call").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    call_lookup = materialize(
        calls.select(join_key, call)
        .unionByName(
            results.select(join_key, F.lit(1).alias("result")), allowMissingColumns=True
        )
        .unionByName(references.select(join_key), allowMissingColumns=True)
        .groupBy("mention")
        .agg(
            F.min(F.when(has_id, F.col("call"))).alias("first_call"),
            F.count_if(has_id & F.isnotnull("call")).alias("n_calls"),
            F.count_if(has_id & F.isnotnull("result")).alias("n_results"),
        )
        .withColumn("linked", F.coalesce(latest_call, earliest_call))
        .withColumn(
            "n_results",
            F.sum("n_results").over(Window.partitionBy(*id_columns, "linked")),
        )
        .drop("first_call")
    ).hint("shuffle_hash")
    return [
        df.select("*", join_key).join(call_lookup, "mention")
        for df in (calls, results, references)
    ]


def _apply_moves(messages: DataFrame, moves: DataFrame) -> DataFrame:
    """Update each message's ``turn`` and ``step`` from the ``move`` of the call at that position, if there is one."""
    joined = join_lookup(
        messages.select("*", _node_key("node")), moves, ["node"], "left"
    )
    return joined.withColumns(
        {name: F.coalesce(f"move.{name}", name) for name in ("turn", "step")}
    )


def link_tool_calls(turns: DataFrame, schemas: Mapping[str, dict]) -> DataFrame:
    """Link tool calls to their results and return one row per message, with ``conv_id``, ``turn``, ``step``,
    ``logged_turn``, ``kind``, ``call_id``, ``json`` and ``problems``.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (a list of ``id``, ``name`` and JSON
    ``arguments``) and, where the role is ``tool``, ``tool_call_id``. ``schemas`` maps each tool to its JSON Schema.

    Sorting by ``MESSAGE_ORDER`` puts a conversation in topological order: a turn's ``text`` is step 0, then each
    ``call`` follows its dependencies and is followed by its ``result``, which inherits the call's turn. A call that
    depends on a call in a later turn is deferred to that turn. Ids may be reused: an id resolves to its most recent
    call, or to its first call if none has occurred yet.

    Invalid messages are kept, with their errors listed in ``problems``. A call may be flagged ``unknown_tool``,
    ``unreadable_arguments``, ``bad_argument``, ``circular_reference``, ``unknown_reference``, ``repeated_id`` (within
    its turn) or ``unanswered``. A result may be flagged ``orphan`` (left in its original turn) or ``repeated_result``
    (ordered by arrival). Duplicate rows produce duplicate messages. If calls in one turn share an id, it resolves to
    the first of them.

    Null text is treated as empty and null arguments as ``{}``. A null call id never matches, while a null ``conv_id``
    or ``turn`` is a regular key value that sorts first. Text is never truncated, extra columns are ignored, and empty
    input produces empty output.
    """
    schemas = {
        tool: json_values.resolve_schema(schema) for tool, schema in schemas.items()
    }
    text = F.coalesce("text", F.lit("")).alias("text")
    is_result = F.col("role").eqNullSafe("tool")
    position_columns = [
        "conv_id",
        "turn",
        F.lit(0).cast("long").alias("step"),
        F.col("turn").alias("logged_turn"),
    ]

    parsed_calls = materialize(
        _explode_calls(turns, schemas).withColumn("logged_turn", F.col("turn"))
    )
    results = turns.where(is_result).select(
        *position_columns, F.col("tool_call_id").alias("call_id"), text
    )
    caller_key = F.struct(
        "conv_id", "turn", "step", F.xxhash64("json").alias("hash")
    ).alias("caller")
    references = parsed_calls.select(
        caller_key, "conv_id", "turn", "step", F.explode("needs").alias("call_id")
    )
    calls, results, references = _with_call_links(parsed_calls, results, references)

    is_orphan = F.isnull("linked")
    intra_turn_edges = parsed_calls.withColumn("after", F.explode("after")).select(
        _node_key("node"), _node_key("need", step="after")
    )
    cross_turn_edges = references.where(~is_orphan).select(
        _node_key("node"), _node_key("need", "linked.turn", "linked.step")
    )
    moves = compute_call_moves(
        parsed_calls.select(_node_key("node")),
        materialize(intra_turn_edges.union(cross_turn_edges)),
    )

    unresolved = materialize(
        references.where(is_orphan)
        .select("caller", F.lit(True).alias("dangles"))
        .distinct()
    )
    call_problems = _collect_problems(
        circular_reference=F.col("move.circular"),
        unknown_reference=F.col("dangles"),
        repeated_id=F.col("n_calls") > 1,
        unanswered=F.col("n_results") == 0,
    )
    calls = _apply_moves(
        join_lookup(calls.select("*", caller_key), unresolved, ["caller"], "left"),
        moves,
    ).select(
        *_POSITION_COLUMNS,
        F.lit("call"),
        "call_id",
        "json",
        F.sort_array(F.array_union("problems", call_problems)),
    )

    aligned_results = results.withColumns(
        {
            name: F.expr(f"nvl2(linked, linked.{name}, {name})")
            for name in ("turn", "step")
        }
    )
    results = (
        _apply_moves(aligned_results, moves)
        .withColumn("step", F.col("step") + (~is_orphan).cast("int"))
        .select(
            *_POSITION_COLUMNS,
            F.lit("result"),
            "call_id",
            _to_json(
                role=F.lit("tool"),
                tool_call_id=F.col("call_id"),
                name=F.col("linked.tool"),
                content=text,
            ),
            _collect_problems(orphan=is_orphan, repeated_result=F.col("n_results") > 1),
        )
    )

    has_only_calls = (text == "") & F.coalesce(F.size("tool_calls") > 0, F.lit(False))
    text_messages = turns.where(~is_result & ~has_only_calls).select(
        *position_columns,
        F.lit("text").alias("kind"),
        F.lit(None).cast("string").alias("call_id"),
        _to_json(role=F.col("role"), content=text).alias("json"),
        F.array().cast("array<string>").alias("problems"),
    )
    return text_messages.union(calls).union(results)


def build_transcripts(messages: DataFrame, max_messages: int = 1000) -> DataFrame:
    """Per conversation: ``conv_id``, ``part``, ``json`` as ``{"messages":[...]}`` and whether it is ``valid``.

    A conversation of more than ``max_messages`` continues in further parts, so that no row grows without bound.
    """
    flagged = messages.select(
        "conv_id", *MESSAGE_ORDER, (F.size("problems") == 0).alias("valid")
    )
    numbered = number_rows(materialize(flagged), MESSAGE_ORDER, within=["conv_id"])
    sorted_messages = F.sort_array(F.collect_list(F.struct("position", "json"))).json
    return numbered.groupBy(
        "conv_id", F.floor(F.col("position") / max_messages).alias("part")
    ).agg(
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_messages, ","), F.lit("]}")
        ).alias("json"),
        F.bool_and("valid").alias("valid"),
    )
