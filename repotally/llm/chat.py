"""Convert a chat service's event log to training texts with a loss mask.

An event is ``(conv_id, turn, message_id, seq, kind, role, text)``. The first three columns identify
a message and order it within its conversation; ``seq`` orders a conversation's events. Event kinds:

``message``     creates a message with its role and any initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  replaces the text and drops the later turns, which replied to the earlier version
``delete``      deletes the message

The log is shuffled once, by conversation, then replayed and rendered within each partition. Skewed
conversations are first compacted per message across all tasks using partial aggregation, so only
their final messages, which form one output text, are shuffled to a single task.
"""

import re

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from repotally.llm.columns import extract_spans, text_or_empty
from repotally.operators.joins import MAX_BROADCAST_KEYS, split_by_match
from repotally.workspace import materialise_with_metrics

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Maximum number of uncompacted events from one conversation that a single task processes.
MAX_EVENTS_PER_TASK = 50_000

_MESSAGE_KEYS = ["conv_id", "turn", "message_id"]

# Event kinds that reset a message's text. On equal seq, the kind listed later takes precedence.
_RESET_EVENT_TYPES = ["message", "edit", "regenerate", "delete"]


def _conversation_window() -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "message_id")


def escape_markers(text: Column) -> Column:
    """Insert an extra backslash between ``<`` and ``|`` to prevent turn marker injection."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape_markers`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _split_skewed_keys(
    df: DataFrame, keys: list[str], threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` occur more than ``threshold`` times and the rest.

    Skewed keys are broadcast, up to :data:`MAX_BROADCAST_KEYS`, to avoid shuffling the text.
    """
    counts = df.groupBy(*keys).count()
    skewed_keys, metrics = materialise_with_metrics(
        counts.filter(col("count") > threshold)
    )
    if not metrics["rows"]:
        return df.limit(0), df
    if metrics["rows"] <= MAX_BROADCAST_KEYS:
        skewed_keys = broadcast(skewed_keys)
    return split_by_match(df, skewed_keys, keys)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each completed ``(conv_id, turn, role, text)`` row to a ``message`` event.

    Every row becomes a separate message. Rows that share a turn are ordered by role, then text.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    duplicate_turns, unique_turns = _split_skewed_keys(rows, ["conv_id", "turn"], 1)
    turn_window = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return (
        duplicate_turns.withColumn("message_id", row_number().over(turn_window))
        .unionByName(unique_turns.withColumn("message_id", lit(1)))
        .withColumns({"seq": col("turn"), "kind": lit("message")})
    )


def _compact_events(events: DataFrame) -> DataFrame:
    """Compact each message's events into a single equivalent event."""
    kind = col("kind")
    version = struct(
        "seq", array_position(lit(_RESET_EVENT_TYPES), kind), "kind", "text"
    )
    states = events.groupBy(*_MESSAGE_KEYS).agg(
        F.max(when(kind != "delta", version)).alias("base"),
        collect_set(when(kind == "delta", struct("seq", "text"))).alias("deltas"),
        F.max(when(isnotnull("role"), struct("seq", "role")))["role"].alias("role"),
        F.max("regenerated_at").alias("regenerated_at"),
        F.max("seq").alias("seq"),
    )
    active_deltas = F.filter(
        sort_array("deltas"),
        lambda delta: isnull("base") | (delta["seq"] >= col("base.seq")),
    )
    return states.select(
        *_MESSAGE_KEYS,
        "seq",
        coalesce("base.kind", lit("message")).alias("kind"),
        "role",
        concat_ws("", "base.text", active_deltas["text"]).alias("text"),
        "regenerated_at",
    )


def replay_events(
    events: DataFrame, max_events_per_task: int = MAX_EVENTS_PER_TASK
) -> DataFrame:
    """Return the final ``(conv_id, turn, message_id, role, text)`` of each remaining message.

    Duplicate events are applied once, and events with a null or unknown kind are ignored. A null
    ``seq`` sorts first, and ties are broken by kind and text, deltas last. Message keys are
    compared null-safely, and a null turn sorts last. Null texts and missing roles become empty
    strings. Other columns are ignored. ``max_events_per_task`` affects the plan, not the result.
    """
    kind = col("kind")
    seq = coalesce(col("seq").cast("bigint"), lit(-(2**63)))
    valid_events = events.filter(kind.isin("delta", *_RESET_EVENT_TYPES)).select(
        *_MESSAGE_KEYS,
        seq.alias("seq"),
        "kind",
        "role",
        text_or_empty().alias("text"),
        when(kind == "regenerate", seq).alias("regenerated_at"),
    )
    skewed, non_skewed = _split_skewed_keys(
        valid_events, ["conv_id"], max_events_per_task
    )
    messages = _compact_events(
        non_skewed.unionByName(_compact_events(skewed)).repartition("conv_id")
    )
    preceding_window = _conversation_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        messages.withColumn(
            "branched_at", F.max("regenerated_at").over(preceding_window)
        )
        .filter("(branched_at IS NULL OR seq >= branched_at) AND kind <> 'delete'")
        .select(*_MESSAGE_KEYS, text_or_empty("role").alias("role"), "text")
    )


def render_conversations(
    messages: DataFrame, target_role: str = "assistant"
) -> DataFrame:
    """Render each conversation from :func:`replay_events` as ``(conv_id, formatted, loss_spans)``.

    A turn consists of the start marker, the percent-encoded role, a newline, the escaped text and
    the end marker. ``loss_spans`` holds the ``(start, end)`` offsets, in code points, of each text
    written by ``target_role``.
    """
    running_window = _conversation_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn = concat(lit(TURN_START), url_encode("role"), lit("\n"), "body", lit(TURN_END))
    with_offsets = (
        messages.select(
            *_MESSAGE_KEYS, "role", escape_markers(col("text")).alias("body")
        )
        .withColumn(
            "end", F.sum(length(turn)).over(running_window).cast("int") - len(TURN_END)
        )
        .withColumn("start", col("end") - length("body"))
    )
    turns = sort_array(collect_list(struct("start", turn.alias("turn"))))["turn"]
    loss_span = when(col("role") == target_role, struct("start", "end"))
    return with_offsets.groupBy("conv_id").agg(
        concat_ws("", turns).alias("formatted"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def format_chats(events: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Replay and render an event log, omitting conversations with no remaining messages."""
    return render_conversations(replay_events(events), target_role)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        text = unescape(substr(turn, length(header) + 2))
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def compute_round_trip_digests(chats: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the training text for validation against the source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline.
    ``loss_sha256`` covers the unescaped text selected by the loss mask.
    """
    formatted = col("formatted")
    loss_texts = transform(extract_spans(formatted, col("loss_spans")), unescape)
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    return chats.select(
        "conv_id",
        "formatted",
        parse_turns(formatted).alias("turns"),
        concat_ws("", loss_texts).alias("trained"),
    ).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
