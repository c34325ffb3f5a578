"""Turning one dialogue of several parties into one training example per party.

Each participant in turn is the assistant, whose messages are learned, and the others are named
users, whose messages are context. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    element_at,
    explode_outer,
    floor,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from threadtiers.llm.corpus import evaluate_once, text_or_empty
from threadtiers.plans.lineage import spooled
from threadtiers.plans.ordering import running_totals
from threadtiers.plans.skew import HotKeyDetector, bounded_join, lookup_join

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_MAX_TURN = 2**63 - 1
_MESSAGE_FIELDS = ("order", "speaker", "content", "turn")


@dataclass(frozen=True)
class ChatTemplate:
    """A message is rendered as ``<begin><role>[ name=<speaker>]\\n<text><end>\\n``."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def header(self, message: Column) -> Column:
        role = concat_ws(" name=", message["role"], message["name"])
        return concat(lit(self.begin), role, lit("\n"))

    def body(self, message: Column) -> Column:
        return concat(message["content"], lit(self.end))

    def defused(self, text: Column) -> Column:
        """Break up the markers in a text with a space, so that it cannot forge a message."""
        for marker in (self.begin, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_size: int = 1024,
) -> DataFrame:
    """Render each conversation of ``conv_id``, ``turn``, ``speaker`` and ``text`` for each party.

    There is one row per ``conv_id``, ``part`` and ``perspective``, with:

    - ``messages``: ``turn``, ``role``, ``name``, ``content`` and ``learned`` of each, in order;
    - ``text``: those messages in the template;
    - ``loss_spans``: the mask, as ``start`` and ``end`` code points in ``text``, from 0 and with
      the end left out. A span is the content and the end marker of one of the party's messages;
    - ``n_messages``, ``n_participants`` and ``n_loss_chars``.

    So that no conversation is gathered whole, one of more than ``part_size`` distinct messages
    comes in consecutive parts of about that many. Each part also has all system messages up to its
    last turn, and is rendered for every party of the conversation; one who is silent in it has no
    spans there.

    The speaker ``system`` keeps that role and is no party; a conversation with no other speaker
    has a null perspective and no spans. A null or blank speaker is ``unknown``, and a null text is
    empty. Null turns come last, tied turns are ordered by speaker and text, and copies of a row
    count once. The rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if part_size < 1:
        raise ValueError("part_size must be positive")
    name = trim(regexp_replace(text_or_empty(speaker), r"\s+", " "))
    name = when(name == "", UNKNOWN_SPEAKER).otherwise(template.defused(name))
    turn = col("turn").cast("bigint")
    messages = turns.select(
        struct("conv_id")
        .cast(turns.select("conv_id").schema.toNullable())
        .alias("conversation"),
        coalesce(turn, lit(_MAX_TURN)).alias("order"),
        name.alias("speaker"),
        template.defused(text_or_empty()).alias("content"),
        turn.alias("turn"),
    )
    later = _find_overflow_turns(messages, part_size)
    parts = (
        _with_parts(messages, later, part_size)
        .groupBy("conversation", "part")
        .agg(sort_array(collect_set(struct(*_MESSAGE_FIELDS))).alias("said"))
    )
    dialogues = (
        _with_context(parts, messages, later)
        .withColumn("perspective", explode_outer("parties"))
        .withColumn("messages", evaluate_once(transform("said", _apply_perspective)))
        .withColumn("loss_spans", evaluate_once(_loss_spans(col("messages"), template)))
    )

    def rendered(message: Column) -> Column:
        return concat(template.header(message), template.body(message), lit("\n"))

    return dialogues.select(
        col("conversation.conv_id").alias("conv_id"),
        "part",
        "perspective",
        "messages",
        array_join(transform("messages", rendered), "").alias("text"),
        "loss_spans",
        size("messages").cast("bigint").alias("n_messages"),
        size("parties").cast("bigint").alias("n_participants"),
        aggregate(
            "loss_spans",
            lit(0).cast("bigint"),
            lambda n, span: n + span["end"] - span["start"],
        ).alias("n_loss_chars"),
    )


def _find_overflow_turns(messages: DataFrame, part_size: int) -> DataFrame:
    """The turns that reach beyond a first part, with running counts of distinct messages."""
    # Counting hashes keeps the texts out of the shuffle; a collision could only enlarge a part.
    weight = count_distinct(xxhash64(*_MESSAGE_FIELDS))
    histogram = messages.groupBy("conversation", "order").agg(weight.alias("weight"))
    ranks = running_totals(histogram, ["conversation"], "order")
    later = ranks.filter(col("weight_so_far") > part_size).drop("weight_in_all")
    return spooled(later, "later-turns")


def _with_parts(messages: DataFrame, later: DataFrame, part_size: int) -> DataFrame:
    """Number the ``part`` of each message, from running counts of its conversation's turns.

    The messages of one turn take their ranks by hash, so even a turn with very many is split,
    and copies stay together.
    """
    key = ["conversation", "order"]
    rank = (
        col("weight_so_far") - 1 - pmod(xxhash64("speaker", "content"), col("weight"))
    )
    part = coalesce(floor(rank / part_size), lit(0))
    return bounded_join(messages, later, key, later.count(), "left").withColumn(
        "part", part
    )


def _with_context(parts: DataFrame, messages: DataFrame, later: DataFrame) -> DataFrame:
    """Give each part the ``parties`` of its whole conversation, and the system messages so far.

    A conversation without ``later`` turns is one part, which has both already.
    """
    key = "conversation"
    probe = HotKeyDetector(messages, "conversation")
    split = later.select(key).distinct()
    prompt = when(col("speaker") == SYSTEM, struct(*_MESSAGE_FIELDS))
    context = (
        bounded_join(messages, split, key, later.count(), "left_semi", probe)
        .groupBy(key)
        .agg(
            collect_set("speaker").alias("speakers"),
            collect_set(prompt).alias("prompts"),
        )
    )
    last_turn = element_at("said", -1)["order"]
    prompted = concat(
        F.filter("prompts", lambda message: message["order"] <= last_turn),
        F.filter("said", lambda message: message["speaker"] != SYSTEM),
    )
    speakers = coalesce("speakers", array_distinct("said.speaker"))
    return lookup_join(
        parts, spooled(context, "chat-context"), key, "left", probe
    ).select(
        key,
        "part",
        array_remove(speakers, SYSTEM).alias("parties"),
        coalesce(sort_array(prompted), "said").alias("said"),
    )


def _apply_perspective(message: Column) -> Column:
    """A message as the party in ``perspective`` sees it."""
    own = message["speaker"].eqNullSafe(col("perspective"))
    role = (
        when(own, "assistant")
        .when(message["speaker"] == SYSTEM, SYSTEM)
        .otherwise("user")
    )
    return struct(
        message["turn"].alias("turn"),
        role.alias("role"),
        when(role == "user", message["speaker"]).alias("name"),
        message["content"].alias("content"),
        own.alias("learned"),
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def advance(so_far: Column, message: Column) -> Column:
        start = so_far["length"] + length(template.header(message))
        end = start + length(template.body(message))
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(message["learned"], array_append(so_far["spans"], span))
        return struct(
            (end + 1).alias("length"), spans.otherwise(so_far["spans"]).alias("spans")
        )

    nothing = struct(lit(0), array()).cast(
        "struct<length: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    return aggregate(messages, nothing, advance)["spans"]
