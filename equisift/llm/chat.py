"""Format conversations as canonical JSON, linking tool calls to their results.

Each turn has the columns `conv_id`, `turn`, `role` and `text`, plus two optional ones:

* `tool_calls`: an array (native or JSON-encoded) of objects with `id`, `name`, `arguments` and an
  optional `depends_on` list of call ids. The name and arguments may also be nested in a `function`
  object, and the arguments may be a JSON-encoded string.
* `tool_call_id`: for a turn with role `tool`, the id of the call whose result is in `text`.

Messages are emitted in topological order, and turn order is preserved. A turn's calls follow its
text, grouped by dependency level, and each level is followed by its results. Every call therefore
appears after the results it depends on and before its own result, regardless of the order in the
log. A call that depends on a call in a later turn is moved to that turn.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    format_string,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    replace,
    sort_array,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from equisift.errors import SettingsError
from equisift.llm.columns import bind_once
from equisift.llm.frames import materialize, text_or_empty
from equisift.llm.prefix_sums import PrefixSums
from equisift.llm.tool_calls import Schema, parse_tool_calls, parse_schema
from equisift.toolkit.skew import look_up

MESSAGES_PER_RECORD = 2_000
BYTES_PER_RECORD = 8 << 20

_CALLS_SCHEMA = (
    "array<struct<call_id: string, name: string, level: int, index: int, needs: array<string>,"
    " message: string, problems: array<string>>>"
)
_CALL_JOIN_KEYS = ["conversation", "call_id"]
_NODE_JOIN_KEYS = ["conversation", "node"]
_MESSAGE_COLUMNS = ["conversation", "order", "kind", "message", "problems"]
_TEXT, _CALL, _RESULT = range(3)

# Control characters whose JSON escape sequences contain a hexadecimal letter.
_HEX_LETTER_ESCAPE_CODES = (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))


def format_conversations(
    turns_df: DataFrame,
    tools: Mapping[str, Schema],
    messages_per_record: int = MESSAGES_PER_RECORD,
    bytes_per_record: int = BYTES_PER_RECORD,
) -> DataFrame:
    """Aggregate turns into one JSON record per conversation.

    The output columns are conv_id, part, n_messages, n_calls, n_results, problems and record.

    `tools` maps each tool name to the JSON Schema of its arguments. `record` is the object
    `{"messages": [...]}`. A conversation that exceeds the message or byte limit is split across
    multiple rows, numbered by `part` from 0, so it is never collected in full. Splits fall between
    exchanges (a turn with its calls and their results), so a record may reach twice the limits. An
    exchange is split only if it exceeds the limits on its own, in which case its rows report
    `split_exchange`.

    No messages are dropped. `problems` is the sorted list of the row's validation errors:
    malformed_call, unknown_tool, invalid_arguments (with the location), duplicate_id,
    missing_result, orphan_result, duplicate_result, dependency_cycle and unmet_dependency (a
    dependency on a nonexistent call). Results for a duplicate id follow the first call with that id.

    Null text is treated as empty, and long text is never truncated. A null role becomes `unknown`,
    and a null `conv_id` is treated like any other key. Turns with a null turn number sort last. Ties
    are broken by content hash, and duplicate rows are kept. Empty input produces empty output.
    """
    if min(messages_per_record, bytes_per_record) < 1:
        raise SettingsError("a record must take at least one message and one byte")
    tools = {name: parse_schema(schema) for name, schema in tools.items()}
    messages_df = materialize(
        _build_messages(_add_turn_positions(turns_df), tools), "messages"
    )

    sorted_messages = sort_array(collect_list(struct("order", "message")))["message"]
    errors = array_distinct(flatten(collect_set("problems")))
    return (
        _with_parts(messages_df, messages_per_record, bytes_per_record)
        .groupBy(col("conversation.conv_id").alias("conv_id"), "part")
        .agg(
            count("*").alias("n_messages"),
            count_if(col("kind") == _CALL).alias("n_calls"),
            count_if(col("kind") == _RESULT).alias("n_results"),
            sort_array(errors).alias("problems"),
            format_string('{"messages":[%s]}', array_join(sorted_messages, ",")).alias(
                "record"
            ),
        )
    )


def _add_turn_positions(turns_df: DataFrame) -> DataFrame:
    def get_optional_column(name: str) -> Column:
        if name not in turns_df.columns:
            return lit(None).cast("string")
        is_array = isinstance(turns_df.schema[name].dataType, ArrayType)
        return to_json(name) if is_array else col(name).cast("string")

    content_cols = [
        coalesce(lower(trim("role")), lit("unknown")).alias("role"),
        make_valid_utf8(text_or_empty()).alias("text"),
        make_valid_utf8(get_optional_column("tool_calls")).alias("tool_calls"),
        make_valid_utf8(get_optional_column("tool_call_id")).alias("call_id"),
    ]
    position = struct(
        isnull("turn").alias("is_last"), "turn", xxhash64(*content_cols).alias("tie")
    )
    return turns_df.select(
        struct("conv_id").alias("conversation"), position.alias("place"), *content_cols
    )


def _build_messages(turns_df: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    is_result = col("role") == "tool"
    has_calls = col("tool_calls").isNotNull()
    calls_df = materialize(
        _extract_tool_calls(turns_df.where(has_calls), tools), "calls"
    )
    results_df = turns_df.where(is_result)
    call_lookup_df = materialize(
        _aggregate_by_call_id(calls_df, results_df), "call-links"
    )
    deps_df = materialize(_resolve_dependencies(calls_df, call_lookup_df), "call-needs")
    forward_refs_df = deps_df.where(col("needed.place") > col("node.place")).select(
        "conversation"
    )
    if not forward_refs_df.isEmpty():
        calls_df = _topological_sort_calls(
            calls_df, deps_df, materialize(forward_refs_df.distinct(), "reordered")
        )
        call_lookup_df = materialize(
            _aggregate_by_call_id(calls_df, results_df), "call-links"
        )
    texts_df = turns_df.where(~is_result).withColumns(
        {
            "order": _order(col("place"), lit(-1), _TEXT, lit(0)),
            "message": _to_canonical_json(role=col("role"), content=col("text")),
            "problems": array(),
        }
    )
    calls_df = _build_call_messages(calls_df, call_lookup_df, deps_df)
    results_df = _build_result_messages(results_df, call_lookup_df)
    dfs_by_kind = {_TEXT: texts_df, _CALL: calls_df, _RESULT: results_df}
    texts_df, calls_df, results_df = (
        df.withColumn("kind", lit(kind)).select(*_MESSAGE_COLUMNS)
        for kind, df in dfs_by_kind.items()
    )
    return texts_df.union(calls_df).union(results_df)


def _extract_tool_calls(turns_df: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_CALLS_SCHEMA))

    @arrow_udf(_CALLS_SCHEMA)
    def parse_calls_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [parse_tool_calls(payload, tools) for payload in payloads.to_pylist()],
            arrow_type,
        )

    # `node` identifies a call by its position in the log; `spot` is its position in the output.
    calls_df = turns_df.select(
        "conversation", "place", inline(parse_calls_udf("tool_calls"))
    )
    node = struct("place", "index")
    output_position = struct("place", "level")
    return calls_df.withColumns({"node": node, "spot": output_position})


def _aggregate_by_call_id(calls_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the first call and the number of calls and results for each call id.

    Both sides are pre-aggregated to one row per id, so the hash join has no hot keys.
    """
    first_call = F.min(struct("place", "level", "node", "name", "spot")).alias("call")
    calls_by_id = calls_df.dropna(subset="call_id").groupBy(*_CALL_JOIN_KEYS)
    calls_by_id = calls_by_id.agg(first_call, count("*").alias("n_calls"))
    results_by_id = results_df.groupBy(*_CALL_JOIN_KEYS).agg(
        count("*").alias("n_results")
    )
    return calls_by_id.join(results_by_id.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left")


def _resolve_dependencies(calls_df: DataFrame, call_lookup_df: DataFrame) -> DataFrame:
    """Return dependency edges from `node` to `needed`, which is null for an unknown call id."""
    deps_df = calls_df.select(*_NODE_JOIN_KEYS, explode("needs").alias("call_id"))
    joined_df = look_up(
        deps_df, call_lookup_df, _CALL_JOIN_KEYS, spread_by=["node"], how="left"
    )
    return joined_df.select(*_NODE_JOIN_KEYS, col("call.node").alias("needed"))


def _topological_sort_calls(
    calls_df: DataFrame, deps_df: DataFrame, conversations_df: DataFrame
) -> DataFrame:
    """Sort calls with Kahn's algorithm, one level of every given conversation per iteration.

    Once a call has no pending dependencies, its dependents are positioned after it. Dependencies
    still pending at the end are part of a cycle or downstream of one.
    """

    def filter_to_conversations(df: DataFrame) -> DataFrame:
        return materialize(
            look_up(df, conversations_df, ["conversation"], ["node"]), "call-graph"
        )

    pending_df = filter_to_conversations(deps_df.where(col("needed").isNotNull()))
    positions_df = filter_to_conversations(
        calls_df.select(*_NODE_JOIN_KEYS, "spot").distinct()
    )
    dep_keys = ["conversation", "needed"]
    next_position = col("spot").withField("level", col("spot.level") + 1)
    while True:
        blocked_df = materialize(
            pending_df.groupBy(*_NODE_JOIN_KEYS).agg(lit(True).alias("waits")),
            "blocked",
        )
        edges_df = look_up(
            pending_df, blocked_df.toDF(*dep_keys, "waits"), dep_keys, ["node"], "left"
        )
        edges_df = materialize(edges_df, "call-graph")
        if (ready_df := edges_df.where(isnull("waits"))).isEmpty():
            break
        updates_df = look_up(
            ready_df, positions_df.toDF(*dep_keys, "spot"), dep_keys, spread_by=["node"]
        )
        updates_df = updates_df.select(*_NODE_JOIN_KEYS, next_position)
        latest_df = (
            positions_df.union(updates_df)
            .groupBy(*_NODE_JOIN_KEYS)
            .agg(F.max("spot").alias("spot"))
        )
        positions_df = materialize(latest_df, "spots")
        pending_df = edges_df.where("waits").drop("waits")

    new_positions_df = materialize(
        positions_df.toDF(*_NODE_JOIN_KEYS, "moved").join(
            blocked_df, _NODE_JOIN_KEYS, "left"
        ),
        "moves",
    )
    errors = concat(
        "problems", _collect_validation_errors(dependency_cycle=col("waits"))
    )
    reordered_df = look_up(
        calls_df, new_positions_df, _NODE_JOIN_KEYS, ["message"], "left"
    ).withColumns({"spot": coalesce("moved", "spot"), "problems": errors})
    return materialize(reordered_df.select(*calls_df.columns), "calls")


def _build_call_messages(
    calls_df: DataFrame, call_lookup_df: DataFrame, deps_df: DataFrame
) -> DataFrame:
    unmet_df = (
        deps_df.where(isnull("needed"))
        .groupBy(*_NODE_JOIN_KEYS)
        .agg(lit(True).alias("is_unmet"))
    )
    errors = _collect_validation_errors(
        duplicate_id=col("n_calls") > 1,
        missing_result=col("n_results").isNull(),
        unmet_dependency=col("is_unmet"),
    )
    joined_df = look_up(
        calls_df, call_lookup_df, _CALL_JOIN_KEYS, spread_by=["node"], how="left"
    )
    return joined_df.join(unmet_df, _NODE_JOIN_KEYS, "left").withColumns(
        {
            "order": _order(col("spot.place"), col("spot.level"), _CALL, col("index")),
            "problems": concat("problems", errors),
        }
    )


def _build_result_messages(
    results_df: DataFrame, call_lookup_df: DataFrame
) -> DataFrame:
    """Build result messages, ordered after their calls. Orphan results keep their log position."""
    is_orphan = col("call").isNull()
    call_position = col("call.spot")
    after_call_order = _order(
        call_position["place"], call_position["level"], _RESULT, col("call.node.index")
    )
    log_order = _order(col("place"), lit(-1), _RESULT, lit(0))
    fields = {"role": "role", "content": "text", "id": "call_id", "name": "call.name"}
    return look_up(
        results_df, call_lookup_df, _CALL_JOIN_KEYS, spread_by=["place"], how="left"
    ).withColumns(
        {
            "order": when(is_orphan, log_order).otherwise(after_call_order),
            "message": _to_canonical_json(
                **{key: col(name) for key, name in fields.items()}
            ),
            "problems": _collect_validation_errors(
                orphan_result=is_orphan, duplicate_result=col("n_results") > 1
            ),
        }
    )


def _order(position: Column, level: Column, kind: int, index: Column) -> Column:
    sort_keys = {"place": position, "level": level, "kind": lit(kind), "index": index}
    return struct(*[column.alias(name) for name, column in sort_keys.items()])


def _collect_validation_errors(**conditions: Column) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def _to_canonical_json(**fields: Column) -> Column:
    """Serialize nullable string fields in Spark, matching `canonical_json` output exactly."""

    def lowercase_hex_escapes(json_col: Column) -> Column:
        # JSON never contains a raw NUL, so it is a safe placeholder for escaped backslashes.
        normalized = replace(json_col, lit("\\\\"), lit("\0"))
        for code in _HEX_LETTER_ESCAPE_CODES:
            normalized = replace(
                normalized, lit(f"\\u{code:04X}"), lit(f"\\u{code:04x}")
            )
        normalized = replace(normalized, lit("\0"), lit("\\\\"))
        return when(json_col.contains("\\u00"), normalized).otherwise(json_col)

    sorted_fields = struct(*[fields[key].alias(key) for key in sorted(fields)])
    return bind_once(
        to_json(sorted_fields, {"ignoreNullFields": "false"}), lowercase_hex_escapes
    )


def _with_parts(messages_df: DataFrame, max_messages: int, max_bytes: int) -> DataFrame:
    """Add a `part` column, splitting oversized conversations with a distributed prefix sum.

    A message's `load` is its share of a record's `capacity`, by message count or by bytes,
    whichever is larger.
    """
    capacity = max_messages * max_bytes
    n_bytes = octet_length("message").cast("long")
    load = least(greatest(n_bytes * max_messages, lit(max_bytes)), lit(capacity))
    oversized_df = messages_df.groupBy("conversation").agg(F.sum(load).alias("load"))
    oversized_df = materialize(
        oversized_df.where(col("load") > capacity).drop("load"), "long-conversations"
    )
    default_part_df = messages_df.withColumn("part", lit(0).cast("long"))
    if oversized_df.isEmpty():
        return default_part_df
    unsplit_df, to_split_df = (
        look_up(
            default_part_df,
            oversized_df,
            ["conversation"],
            spread_by=["order"],
            how=how,
        )
        for how in ("left_anti", "left_semi")
    )
    sort_key = struct("conversation", "order", xxhash64("message").alias("tie"))
    to_split_df = to_split_df.withColumns(
        {"key": sort_key, "load": load, "exchange": col("order.place")}
    )
    split_df = _split_into_parts(materialize(to_split_df, "long-messages"), capacity)
    return unsplit_df.unionByName(split_df.select(unsplit_df.columns))


def _split_into_parts(messages_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each exchange to the part it starts in, splitting oversized exchanges by message."""
    offsets_df = materialize(
        PrefixSums(messages_df, "key", {"before": "load"}).apply(messages_df), "placed"
    )
    exchanges_df = offsets_df.groupBy("conversation", "exchange").agg(
        F.min("before"), F.sum("load")
    )
    exchanges_df = materialize(
        exchanges_df.toDF("conversation", "exchange", "start", "size"), "sizes"
    )
    base_offsets_df = exchanges_df.groupBy("conversation").agg(
        F.min("start").alias("origin")
    )
    offsets_df = look_up(
        offsets_df, exchanges_df, ["conversation", "exchange"], spread_by=["before"]
    )
    offsets_df = look_up(
        offsets_df,
        materialize(base_offsets_df, "origins"),
        ["conversation"],
        ["before"],
    )
    is_split = col("size") > capacity
    start_offset = when(is_split, col("before")).otherwise(col("start")) - col("origin")
    return offsets_df.withColumns(
        {
            "part": call_function("div", start_offset, lit(capacity)),
            "problems": concat(
                "problems", _collect_validation_errors(split_exchange=is_split)
            ),
        }
    )
