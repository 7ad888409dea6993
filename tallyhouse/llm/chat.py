"""Convert conversation logs with tool calls into canonical JSON for training.

In the log, an ``assistant`` turn may contain any number of blocks such as::

    <tool_call>{"id": "b", "name": "book", "arguments": {"row": 4}, "depends_on": ["a"]}</tool_call>

and the text of a ``tool`` turn is a result, ``{"call_id": "b", "content": ...}``. Calls and results
may appear in any order. In the output, each call comes after its dependencies and is immediately
followed by its result.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.corpus import prepare, text_or_empty
from tallyhouse.llm.tool_json import canonical, parse_json
from tallyhouse.llm.tool_schemas import require_supported_schema, iter_violations
from tallyhouse.llm.workspace import materialize_result, workspace
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import ordered_scan, sum_before

_OPEN, _CLOSE = "<tool_call>", "</tool_call>"
_ROLES = ("system", "user", "assistant", "tool")


class _Message(NamedTuple):
    kind: str
    call_id: str | None
    json: str
    problems: list[str]
    # Ids of this call's dependencies that are not yet known to precede it.
    needs: list[str]


_MESSAGES_TYPE = pa.list_(
    pa.struct(
        zip(
            _Message._fields,
            3 * [pa.string()] + 2 * [pa.list_(pa.string())],
            strict=True,
        )
    )
)


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], messages_per_part: int = 1024
) -> DataFrame:
    """Link tool calls to their results, then order, validate and serialize each conversation.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. ``tools`` maps each tool
    name to the JSON schema of its arguments. Returns only ``conv_id``, ``part``, ``json``
    (``{"messages": [...]}``), ``n_messages``, ``n_calls``, ``n_linked``, the sorted ``problems``
    and ``valid``. Each conversation is split into parts of at most ``messages_per_part`` messages,
    with one row per part, numbered from 0.

    Invalid data is reported, never dropped. Malformed calls and results are kept as text. Only the
    first call and first result with a given id are linked; the rest stay in place and are reported.
    Duplicate rows count once. Ties on turn number are broken by a content hash, null turn numbers
    sort first, and rows with a null ``conv_id`` form one conversation. Null text is treated as
    empty, and a null role as unknown. A schema that is not fully supported raises ``ValueError``
    immediately.
    """
    schemas = parse_json(json.dumps(tools))
    for schema in schemas.values():
        require_supported_schema(schema)

    def parse_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(roles.to_pylist(), texts.to_pylist(), strict=True)
        return pa.array(
            [list(_parse_turn(role, text, schemas)) for role, text in pairs],
            _MESSAGES_TYPE,
        )

    role, text = (
        make_valid_utf8(c) for c in (col("role").cast("string"), text_or_empty())
    )
    parsed = arrow_udf(parse_turns, from_arrow_type(_MESSAGES_TYPE))(role, text)
    with workspace(prepare(turns.sparkSession), "chat") as scratch:
        messages = scratch.store(
            turns.select(
                "conv_id", "turn", xxhash64(role, text).alias("tie"), posexplode(parsed)
            )
            .select("conv_id", struct("turn", "tie", "pos").alias("at"), "col.*")
            .dropDuplicates(["conv_id", "at"])
        )
        linked = materialize_result(_link_tool_results(messages), "messages")

    # Row numbers split very large conversations into parts, bounding each collect_list.
    numbered = ordered_scan(
        linked, ["conv_id"], ["place", "is_linked"], number=sum_before(lit(1))
    )
    ordered_json = array_join(
        sort_array(collect_list(struct("number", "json")))["json"], ","
    )
    part = floor(col("number") / messages_per_part).alias("part")
    return (
        numbered.groupBy("conv_id", part)
        .agg(
            concat(lit('{"messages":['), ordered_json, lit("]}")).alias("json"),
            count("*").alias("n_messages"),
            count_if(col("kind") == "call").alias("n_calls"),
            count_if("is_linked").alias("n_linked"),
            sort_array(array_distinct(flatten(collect_list("problems")))).alias(
                "problems"
            ),
        )
        .withColumn("valid", size("problems") == 0)
    )


def _link_tool_results(messages: DataFrame) -> DataFrame:
    """Assign each message a ``place`` sort key. An ``is_linked`` result shares its call's key."""
    kind, position, first_call, first_result = map(
        col, ("kind", "at", "first_call", "first_result")
    )

    def build_join_key(call_id_column: str) -> Column:
        return struct("conv_id", col(call_id_column).alias("call_id")).alias("id")

    tool_messages = messages.where(kind != "text").select(
        "*", build_join_key("call_id")
    )
    first_positions = tool_messages.groupBy("id").agg(
        F.min(when(kind == "call", position)).alias("first_call"),
        F.min(when(kind == "result", position)).alias("first_result"),
    )
    dependencies = tool_messages.select(
        "conv_id", "at", explode("needs").alias("needed")
    )
    unmet_dependencies = (
        skew_join(
            dependencies.select("*", build_join_key("needed")),
            first_positions,
            ["id"],
            "left",
        )
        .where(first_call.isNull() | (first_call > position))
        .select("conv_id", "at", lit(True).alias("is_unmet"))
        .distinct()
    )

    checks = {
        "duplicate_call": (kind == "call") & (position != first_call),
        "unanswered_call": (kind == "call") & first_result.isNull(),
        "missing_dependency": col("is_unmet"),
        "duplicate_result": (kind == "result") & (position != first_result),
        "orphan_result": (kind == "result") & first_call.isNull(),
        "result_before_call": (kind == "result")
        & (position["turn"] < first_call["turn"]),
    }
    problems = [
        when(cond, concat(lit(f"{name} "), "call_id")) for name, cond in checks.items()
    ]
    is_linked = (kind == "result") & (position == first_result) & first_call.isNotNull()
    linked = (
        skew_join(tool_messages, first_positions.hint("shuffle_hash"), ["id"])
        .join(unmet_dependencies, ["conv_id", "at"], "left")
        .withColumns(
            {
                "place": when(is_linked, first_call).otherwise(position),
                "is_linked": is_linked,
                "problems": concat("problems", array_compact(array(*problems))),
            }
        )
    )
    text_messages = messages.where(kind == "text").withColumns(
        {"place": position, "is_linked": lit(False)}
    )
    columns = ["conv_id", "place", "is_linked", "kind", "json", "problems"]
    return text_messages.select(*columns).union(linked.select(*columns))


def _parse_turn(role: str | None, text: str, schemas: Mapping) -> Iterator[_Message]:
    """Parse one turn and yield its messages in order."""
    problems = [] if role in _ROLES else ["unknown_role"]
    calls = []
    if role == "tool":
        with suppress(ValueError):
            yield _parse_tool_result(text)
            return
        problems.append("malformed_result")
    elif role == "assistant" and _OPEN in text:
        leading_text, *blocks = text.split(_OPEN)
        text_parts = [leading_text]
        for block in blocks:
            body, closing_tag, trailing_text = block.partition(_CLOSE)
            try:
                calls.append(_parse_tool_call(body if closing_tag else "", schemas))
                text_parts.append(trailing_text)
            except ValueError:
                problems.append("malformed_call")
                text_parts.append(_OPEN + block)
        text = "".join(text_parts).strip()
    if text or not calls:
        yield _Message(
            "text", None, canonical({"role": role, "content": text}), problems, []
        )
    yield from _sort_calls_topologically(calls)


def _parse_tool_result(text: str) -> _Message:
    match parse_json(text):
        case {"call_id": str(call_id), **rest}:
            message = {
                "role": "tool",
                "call_id": call_id,
                "content": rest.get("content"),
            }
            return _Message("result", call_id, canonical(message), [], [])
    raise ValueError("a result is an object that names its call")


def _parse_tool_call(text: str, schemas: Mapping) -> _Message:
    match parse_json(text):
        case {"id": str(call_id), "name": str(name), **rest}:
            arguments, dependencies = (
                rest.get("arguments", {}),
                rest.get("depends_on") or [],
            )
        case _:
            raise ValueError("a call is an object with an id and a name")
    if not isinstance(dependencies, list) or not all(
        isinstance(dep, str) for dep in dependencies
    ):
        raise ValueError("a call depends on a list of ids")
    if isinstance(arguments, str):
        # Many loggers write the arguments as a JSON-encoded string.
        with suppress(ValueError):
            arguments = parse_json(arguments)
    if name in schemas:
        problems = [
            f"bad_argument {call_id} {v}"
            for v in iter_violations(arguments, schemas[name])
        ]
    else:
        problems = [f"unknown_tool {call_id}"]
    call = {"id": call_id, "name": name, "arguments": arguments}
    dependencies = sorted(set(dependencies))
    if dependencies:
        call["depends_on"] = dependencies
    message = {"role": "assistant", "tool_call": call}
    return _Message("call", call_id, canonical(message), problems, dependencies)


def _sort_calls_topologically(calls: Sequence[_Message]) -> Iterator[_Message]:
    """Sort one turn's calls topologically, breaking ties by input order.

    Calls blocked by a dependency cycle come last.
    """
    index_by_id = {call.call_id: i for i, call in reversed(list(enumerate(calls)))}
    sorter = TopologicalSorter(
        {
            i: [index_by_id[dep] for dep in call.needs if dep in index_by_id]
            for i, call in enumerate(calls)
        }
    )
    with suppress(CycleError):
        sorter.prepare()
    order, ready = [], sorted(sorter.get_ready())
    while ready:
        order.append(heapq.heappop(ready))
        sorter.done(order[-1])
        for i in sorter.get_ready():
            heapq.heappush(ready, i)
    blocked = set(range(len(calls))).difference(order)
    for i in order + sorted(blocked):
        call = calls[i]
        cycle_problems = [f"dependency_cycle {call.call_id}"] if i in blocked else []
        external_deps = [dep for dep in call.needs if dep not in index_by_id]
        yield call._replace(
            problems=call.problems + cycle_problems, needs=external_deps
        )
