"""Convert conversation logs with tool calls into ordered, validated, canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. Two more columns are optional:

* ``tool_calls``, of ``TOOL_CALLS_TYPE``. A call's ``arguments`` are JSON text, and ``depends_on``
  lists the ids of the calls whose results it needs.
* ``tool_call_id``: the call that a message with the role ``tool`` responds to.

Only built-in Spark SQL functions are used. Messages are joined on conversation and call id, so
long conversations are distributed across partitions and do not cause skew.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.llm.documents import materialize_and_cleanup
from roadpanel.llm.json_schema import Schema, find_violations
from roadpanel.operators.joins import join_lookup, null_safe_join
from roadpanel.operators.ordering import with_global_row_number
from roadpanel.runtime import stage

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TOOL_ROLE = "tool"

_CALL_JOIN_KEY = ("conv_id", "call_id")
_EVENT_KINDS = ("message", "call", "result")


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return a row per message, call and result with ``place``, ``kind``, ``json``, ``problems``.

    Sorting by ``place`` orders a conversation topologically. A message is followed by its calls,
    grouped by dependency level, and each level by its results, wherever they were logged. A call's
    level is higher than those of its dependencies. Null turns sort last, and the JSON breaks ties.

    The JSON is canonical: keys are sorted at every depth, and there are no null fields or spaces.
    ``tools`` maps each tool's name to the JSON Schema of its arguments.

    All rows are retained, including duplicates; validation errors are listed in ``problems``. Null
    text is treated as empty, and messages with a null ``conv_id`` form a single conversation.
    """
    return _build_events(_standardise_messages(messages), tools)


def format_chats(
    messages: DataFrame, tools: Mapping[str, Schema], part_size: int = 1_000
) -> DataFrame:
    """Serialise each conversation as ``chat``, a JSON object with its :func:`link_tool_calls` rows.

    To bound row size, a conversation with more than ``part_size`` entries is split across rows,
    numbered by ``part`` from 0. Each row also has ``n_entries``, ``n_calls`` and an array of
    distinct ``problems``, which is empty if the row is valid for training.
    """
    events = _build_chunked_events(_standardise_messages(messages), tools, part_size)
    entries = F.sort_array(F.collect_list(F.struct("place", "json")))["json"]
    return events.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_entries"),
        F.count_if(F.col("kind") == "call").alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
        F.concat(F.lit('{"messages":['), F.array_join(entries, ","), F.lit("]}")).alias(
            "chat"
        ),
    )


def _standardise_messages(messages: DataFrame) -> DataFrame:
    def get_optional_column(name: str, data_type: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast(
            data_type
        )

    return messages.select(
        "conv_id",
        "turn",
        F.lower(F.trim("role")).alias("role"),
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("content"),
        F.coalesce(get_optional_column("tool_calls", TOOL_CALLS_TYPE), F.array()).alias(
            "tool_calls"
        ),
        get_optional_column("tool_call_id", "string").alias("call_id"),
    )


def _build_events(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    is_result = F.col("role").eqNullSafe(TOOL_ROLE)
    calls = stage(_extract_calls(messages))
    results = messages.filter(is_result).drop("tool_calls")
    links = _join_calls_to_results(calls, results)
    linked_calls = _hash_join(
        calls,
        materialize_and_cleanup(
            _hash_join(links, _find_unmet_dependencies(calls, links))
        ),
    )
    return (
        _build_message_events(messages.filter(~is_result))
        .union(_build_call_events(linked_calls, tools))
        .union(_build_result_events(_hash_join(results, links)))
    )


def _extract_calls(messages: DataFrame) -> DataFrame:
    """Return a row per call with its level (``wave``) and dependencies on ``earlier`` messages."""
    calls = F.col("tool_calls")

    def build_call_struct(call: Column, level: Column) -> Column:
        return F.struct(
            call["id"].alias("call_id"),
            call["name"].alias("name"),
            call["arguments"].alias("arguments"),
            F.array_except(call["depends_on"], calls["id"]).alias("earlier"),
            level.alias("wave"),
        )

    indexed_calls = F.posexplode(
        F.zip_with(calls, _compute_topological_levels(calls), build_call_struct)
    ).alias("index", "call")
    exploded = messages.filter(F.size(calls) > 0).select(
        "conv_id", "turn", indexed_calls
    )
    return exploded.select("conv_id", "turn", "index", "call.*")


def _compute_topological_levels(calls: Column) -> Column:
    """Run Kahn's algorithm on a message's calls. Calls in or downstream of a cycle get null."""

    def assign_next_level(state: Column, current_level: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.coalesce(
                F.arrays_overlap(call["depends_on"], state["waiting"]), F.lit(False)
            )

        levels = F.zip_with(
            calls,
            state["waves"],
            lambda call, level: F.coalesce(
                level, F.when(~is_blocked(call), current_level)
            ),
        )
        blocked_ids = F.filter(calls, is_blocked)["id"]
        next_state = F.struct(levels.alias("waves"), blocked_ids.alias("waiting"))
        is_stalled = (current_level > 0) & ~F.array_max(state["waves"]).eqNullSafe(
            current_level - 1
        )
        return F.when(is_stalled, state).otherwise(next_state)

    null_levels = F.array_repeat(F.lit(None).cast("int"), F.size(calls))
    initial_state = F.struct(null_levels.alias("waves"), calls["id"].alias("waiting"))
    return F.aggregate(
        F.sequence(F.lit(0), F.size(calls) - 1), initial_state, assign_next_level
    )["waves"]


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Hash-join calls to results by id, first aggregating each to a row per id to avoid fan-out."""
    has_id = F.isnotnull("call_id")
    first_call = F.min(
        F.struct(_place("call", _call_level_sort_key(), F.col("index")), "name")
    ).alias("first")
    call_summary = (
        calls.filter(has_id)
        .groupBy(*_CALL_JOIN_KEY)
        .agg(first_call, F.count("*").alias("n_calls"))
    )
    result_counts = (
        results.filter(has_id)
        .groupBy(*_CALL_JOIN_KEY)
        .agg(F.count("*").alias("n_results"))
    )
    return materialize_and_cleanup(_hash_join(call_summary, result_counts))


def _find_unmet_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Find calls with cross-message dependencies that match no answered call in an earlier turn."""
    dependencies = calls.select(
        "conv_id", F.col("call_id").alias("caller"), "turn", F.explode("earlier")
    )
    dependencies = _hash_join(dependencies.withColumnRenamed("col", "call_id"), links)
    is_met = (F.col("first.place.turn") < F.col("turn")) & (F.col("n_results") > 0)
    return (
        dependencies.filter(~F.coalesce(is_met, F.lit(False)))
        .groupBy("conv_id", F.col("caller").alias("call_id"))
        .agg(F.count("*").alias("n_unmet"))
    )


def _hash_join(df: DataFrame, call_lookup: DataFrame) -> DataFrame:
    return null_safe_join(df, call_lookup.hint("shuffle_hash"), _CALL_JOIN_KEY, "left")


def _call_level_sort_key() -> Column:
    """Return a sort key that orders calls by dependency level, nulls last."""
    return F.coalesce("wave", F.lit(2**31 - 1))


def _place(
    kind: str, level: Column | None = None, index: Column | None = None
) -> Column:
    return F.struct(
        F.isnull("turn").alias("lacks_turn"),
        "turn",
        (F.lit(-1) if level is None else level).alias("wave"),
        F.lit(_EVENT_KINDS.index(kind)).alias("step"),
        (F.lit(0) if index is None else index).alias("index"),
    ).alias("place")


def _build_event_columns(
    kind: str, sort_key: Column, fields: dict[str, Column], problems: Column
) -> list[Column]:
    entry = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return [
        F.col("conv_id"),
        sort_key.alias("place"),
        F.lit(kind).alias("kind"),
        F.to_json(entry, {"ignoreNullFields": "true"}).alias("json"),
        problems.alias("problems"),
    ]


def _list_failed_checks(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in conditions.items()))
    )


def _build_message_events(messages: DataFrame) -> DataFrame:
    fields = {"content": F.col("content"), "role": F.col("role")}
    problems = _list_failed_checks(
        missing_role=F.isnull("role"), missing_turn=F.isnull("turn")
    )
    return messages.select(
        _build_event_columns("message", _place("message"), fields, problems)
    )


def _build_call_events(calls: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    parsed, name = F.col("parsed"), F.col("name")
    call = F.struct(
        parsed.alias("arguments"),
        F.col("call_id").alias("id"),
        name,
        F.when(parsed.isNull(), F.col("arguments")).alias("raw_arguments"),
    )
    problems = _list_failed_checks(
        missing_call_id=F.isnull("call_id"),
        repeated_call_id=F.col("n_calls") > 1,
        unanswered_call=F.isnull("n_results"),
        unmet_dependency=F.col("n_unmet") > 0,
        dependency_cycle=F.isnull("wave"),
        unknown_tool=name.isNull() | ~name.isin(list(tools)),
        malformed_arguments=parsed.isNull(),
    )
    violations = (
        F.when(name == tool, find_violations(parsed, tools[tool], tool))
        for tool in tools
    )
    problems = F.concat(problems, F.coalesce(*violations, F.array()))
    sort_key = _place("call", _call_level_sort_key(), F.col("index"))
    fields = {"role": F.lit("assistant"), "tool_call": call}
    calls = calls.withColumn("parsed", _parse_json_strict(F.col("arguments")))
    return calls.select(_build_event_columns("call", sort_key, fields, problems))


def _parse_json_strict(text: Column) -> Column:
    """Parse JSON, returning null if invalid. Rejects trailing content, which Spark would ignore."""
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return F.when(
        F.try_variant_get(wrapped, "$[1]", "string") == sentinel, F.try_parse_json(text)
    )


def _build_result_events(results: DataFrame) -> DataFrame:
    linked_sort_key = F.col("first.place").withField(
        "step", F.lit(_EVENT_KINDS.index("result"))
    )
    fields = {
        "content": F.col("content"),
        "name": F.col("first.name"),
        "role": F.col("role"),
        "tool_call_id": F.col("call_id"),
    }
    problems = _list_failed_checks(
        orphan_result=F.isnull("first"), repeated_result=F.col("n_results") > 1
    )
    sort_key = F.coalesce(linked_sort_key, _place("result"))
    return results.select(_build_event_columns("result", sort_key, fields, problems))


def _build_chunked_events(
    messages: DataFrame, tools: Mapping[str, Schema], part_size: int
) -> DataFrame:
    """Build events with a ``part`` number. Only oversized conversations need a distributed sort."""
    sizes = messages.groupBy("conv_id").agg(
        F.sum(F.size("tool_calls") + 1).alias("size")
    )
    oversized = stage(sizes.filter(F.col("size") > part_size))
    first_part = F.lit(0).cast("bigint")
    if oversized.isEmpty():
        return _build_events(messages, tools).withColumn("part", first_part)
    flagged_messages = join_lookup(messages, oversized, ["conv_id"], "left")
    single_part_events = _build_events(flagged_messages.filter(F.isnull("size")), tools)
    multi_part_events = _build_events(
        flagged_messages.filter(F.isnotnull("size")), tools
    )
    multi_part_events = materialize_and_cleanup(
        multi_part_events.withColumn("copy", F.spark_partition_id())
    )
    numbered = with_global_row_number(
        multi_part_events, ["conv_id", "place", "json", "copy"]
    )
    offsets = numbered.groupBy("conv_id").agg(F.min("row_no").alias("first_no"))
    part = F.expr(f"(row_no - first_no) div {part_size}").alias("part")
    chunked_events = join_lookup(numbered, offsets, ["conv_id"]).select(
        *single_part_events.columns, part
    )
    return chunked_events.union(single_part_events.withColumn("part", first_part))
