"""Chat transcripts with tool use: link results to calls, order and validate the calls, and write canonical JSON.

A message has ``conv_id``, ``turn``, ``role``, ``text``, its ``tool_calls`` (``CALLS_TYPE``) and, if it is a tool
result, the ``tool_call_id`` it responds to. A call may depend on calls from earlier turns or from the same message.
Turns are already in causal order, so sorting each message's calls by their dependencies, and placing each result
directly after its call's message, sorts the whole conversation topologically.

Only built-in Spark functions are used. Conversations are never collected into one row: the join key is the call ID.
Only keys and validation errors are materialized. A result is shuffled once, to join it to its call. Messages with calls
are shuffled only if the invalid ones are too many to broadcast, and messages without tool use are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.frames import materialize_as_parquet, let
from lotledger.llm.json_schema import schema_violations
from lotledger.operators.joins import Measured, join_lookup

CALLS_TYPE = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
TOOL_ROLE = "tool"

_CALL_KEY = ["conv_id", "tool_call_id"]
_MESSAGE_KEY = ["conv_id", "turn", "message"]


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message with ``conv_id``, ``turn``, ``role``, ``slot``, ``step``, ``json`` and ``problems``.

    ``tools`` holds each tool's ``name`` and the JSON Schema of its ``parameters``. Sorting a conversation by ``slot``
    and ``step`` puts results after their calls. ``json`` has sorted keys and no whitespace, even in nested arguments.

    No message is dropped. ``problems`` is a sorted list of errors, empty for a valid message, each prefixed with a call
    ID: ``unknown tool``, ``invalid JSON``, a schema violation, ``no result``, ``repeated id``, ``circular
    dependency`` and ``unmet dependency`` for a call; ``no such call`` and ``repeated result`` for a result. When calls
    or results share an ID, the earliest is used, with ties broken by content. Duplicate rows get identical output.

    Text is never truncated, empty text is preserved, and null text becomes JSON null. Null arguments become an empty
    object, and a null ID matches nothing. A null conversation or turn is treated as a regular value and sorts first.
    Extra columns are ignored, and empty input gives empty output.
    """
    calls = F.array_compact(F.coalesce(F.col("tool_calls"), F.array().cast(CALLS_TYPE)))
    normalized = messages.select(*MESSAGE_COLUMNS).withColumn("tool_calls", calls)
    normalized = normalized.withColumn(
        "message", F.xxhash64(F.to_json(F.struct(*MESSAGE_COLUMNS)))
    )
    is_result = F.col("role").eqNullSafe(TOOL_ROLE) | F.col("tool_call_id").isNotNull()

    validated_calls = materialize_as_parquet(
        _validate_calls(_get_messages_with_calls(normalized), tools), "calls"
    )
    links = materialize_as_parquet(
        _match_calls_to_results(validated_calls, normalized), "links"
    ).hint("shuffle_hash")
    call_problems = Measured.of(_collect_call_problems(validated_calls, links)).for_join

    def attach_problems(df: DataFrame) -> DataFrame:
        without_calls = df.where(F.size("tool_calls") == 0)
        joined = join_lookup(
            _get_messages_with_calls(df), call_problems, _MESSAGE_KEY
        ).unionByName(without_calls, allowMissingColumns=True)
        problems = F.coalesce("problems", F.array())
        return joined.withColumns(
            {"slot": F.col("turn"), "step": F.lit(0), "problems": problems}
        )

    return _format_messages(
        _reorder_results(
            attach_problems(normalized.where(is_result)), links
        ).unionByName(attach_problems(normalized.where(~is_result)))
    )


def _get_messages_with_calls(messages: DataFrame) -> DataFrame:
    """Return the messages that have tool calls, with their calls sorted in dependency order."""
    return messages.where(F.size("tool_calls") > 0).withColumn(
        "tool_calls", _sort_topologically(F.col("tool_calls"))
    )


def _sort_topologically(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm. Each round emits the unblocked calls in their original order.

    Calls in a cycle, or downstream of one, stay blocked. They are placed last and flagged as ``circular``.
    """

    def with_circular_flag(call_array: Column, circular: bool) -> Column:
        fields = ("id", "name", "arguments", "depends_on")
        return F.transform(
            call_array,
            lambda call: F.struct(
                *(call[name].alias(name) for name in fields),
                F.lit(circular).alias("circular"),
            ),
        )

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def split_by_readiness(waiting_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return F.coalesce(
                    F.arrays_overlap(call.depends_on, waiting_ids), F.lit(False)
                )

            sorted_calls = F.concat(
                state.taken,
                with_circular_flag(
                    F.filter(state.waiting, lambda call: ~is_blocked(call)),
                    circular=False,
                ),
            )
            return F.struct(
                sorted_calls.alias("taken"),
                F.filter(state.waiting, is_blocked).alias("waiting"),
            )

        return F.when(
            F.size(state.waiting) > 0, let(state.waiting.id, split_by_readiness)
        ).otherwise(state)

    waiting = with_circular_flag(calls, circular=True)
    initial_state = F.struct(
        F.slice(waiting, 1, 0).alias("taken"), waiting.alias("waiting")
    )
    return F.aggregate(
        calls,
        initial_state,
        emit_ready_calls,
        lambda state: F.concat(state.taken, state.waiting),
    )


def _validate_calls(messages_with_calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per call with its position (``place``), ID, dependencies and call-level errors (``faults``)."""
    unique_tools = (
        tools.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("parameters").alias("parameters"))
    )
    schemas = unique_tools.select(
        "name", F.try_parse_json(F.coalesce("parameters", F.lit("{}"))).alias("schema")
    )
    # An inner explode would add a filter that sorts each message's calls a second time.
    exploded = messages_with_calls.select(
        *_MESSAGE_KEY, F.posexplode_outer("tool_calls").alias("place", "call")
    )
    parsed = exploded.select(*_MESSAGE_KEY, "place", "call.*").withColumn(
        "arguments", _parse_arguments(F.col("arguments"))
    )
    arguments = F.col("arguments")
    schema = F.col("schema")
    errors = F.array(
        F.when(schema.isNull(), "unknown tool"),
        F.when(arguments.isNull(), "invalid JSON"),
        F.when(F.col("circular"), "circular dependency"),
    )
    violations = F.coalesce(
        F.when(arguments.isNotNull(), schema_violations(arguments, schema)), F.array()
    )
    return join_lookup(parsed, Measured.of(schemas).for_join, ["name"]).select(
        *_MESSAGE_KEY,
        "place",
        F.col("id").alias("tool_call_id"),
        "depends_on",
        F.concat(F.array_compact(errors), violations).alias("faults"),
    )


def _match_calls_to_results(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the earliest ``caller`` and the earliest ``result``, if any, for each call ID in a conversation."""

    def get_earliest_per_call_id(
        df: DataFrame, output_col: str, *order_by: str
    ) -> DataFrame:
        with_call_id = df.where(F.col("tool_call_id").isNotNull())
        return with_call_id.groupBy(*_CALL_KEY).agg(
            F.min(F.struct(*order_by)).alias(output_col)
        )

    callers = get_earliest_per_call_id(calls, "caller", "turn", "message", "place")
    results = get_earliest_per_call_id(messages, "result", "turn", "message")
    return join_lookup(callers, results.hint("shuffle_hash"), _CALL_KEY)


def _reorder_results(results: DataFrame, links: DataFrame) -> DataFrame:
    """Move each call's first result after that call's message. Flag duplicate and unmatched results in place."""
    is_first = F.col("result").eqNullSafe(F.struct("turn", "message"))
    error = F.when(F.isnull("caller"), "no such call").when(
        ~is_first, "repeated result"
    )
    problems = F.array_compact(
        F.array_append("problems", _format_problem(F.col("tool_call_id"), error))
    )
    updated_columns = {
        "slot": F.when(is_first, F.col("caller.turn")).otherwise(F.col("slot")),
        "step": F.when(is_first, F.col("caller.place") + 1).otherwise(F.col("step")),
        "problems": F.sort_array(problems),
    }
    return (
        join_lookup(results, links, _CALL_KEY)
        .withColumns(updated_columns)
        .drop("caller", "result")
    )


def _collect_call_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate ``problems`` for each message with an invalid call. The list is bounded by the message's size."""
    is_duplicate = F.col("caller").isNotNull() & ~F.col("caller").eqNullSafe(
        F.struct("turn", "message", "place")
    )
    link_error = F.when(is_duplicate, "repeated id").when(
        F.col("result").isNull(), "no result"
    )
    exploded_errors = F.explode(
        F.array_compact(F.array_append("faults", link_error))
    ).alias("fault")
    call_id = F.col("tool_call_id").alias("id")
    call_errors = join_lookup(calls, links, _CALL_KEY).select(
        *_MESSAGE_KEY, call_id, exploded_errors
    )

    dependencies = calls.select(
        *_MESSAGE_KEY, call_id, F.explode("depends_on").alias("tool_call_id")
    )
    is_met = (F.col("caller.turn") < F.col("turn")) | (
        F.col("caller.message") == F.col("message")
    )
    unmet_dependencies = join_lookup(dependencies, links, _CALL_KEY).where(
        ~F.coalesce(is_met, F.lit(False))
    )
    return (
        call_errors.union(
            unmet_dependencies.select(*_MESSAGE_KEY, "id", F.lit("unmet dependency"))
        )
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.sort_array(
                F.collect_set(_format_problem(F.col("id"), F.col("fault")))
            ).alias("problems")
        )
    )


def _format_problem(call_id: Column, error: Column) -> Column:
    return F.concat(F.coalesce(call_id, F.lit("null")), F.lit(": "), error)


def _parse_arguments(arguments: Column) -> Column:
    """Parse to a variant, which sorts object keys and so serializes canonically. Duplicate keys are invalid JSON."""
    return F.try_parse_json(F.coalesce(arguments, F.lit("{}")))


def _format_messages(messages: DataFrame) -> DataFrame:
    def canonicalize_call(call: Column) -> Column:
        dependencies = F.sort_array(F.array_distinct(F.array_compact(call.depends_on)))
        return F.struct(
            F.coalesce(
                _parse_arguments(call.arguments), call.arguments.cast("variant")
            ).alias("arguments"),
            F.when(F.size(dependencies) > 0, dependencies).alias("depends_on"),
            call.id.alias("id"),
            call["name"].alias("name"),
        )

    record = F.struct(
        F.coalesce(F.col("text").cast("variant"), F.parse_json(F.lit("null"))).alias(
            "content"
        ),
        "role",
        "tool_call_id",
        F.when(
            F.size("tool_calls") > 0, F.transform("tool_calls", canonicalize_call)
        ).alias("tool_calls"),
    )
    record_json = F.to_json(record, {"ignoreNullFields": "true"})
    return messages.select(
        "conv_id", "turn", "role", "slot", "step", record_json.alias("json"), "problems"
    )
