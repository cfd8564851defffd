"""Convert messages that quote each other, such as emails and forum posts, into chat conversations.

1. Group each message's lines into quote levels by their leading `>` markers. Each paragraph is
   normalised and hashed, so it matches regardless of how a reply wraps or indents it.
2. Join quoted paragraphs to the latest earlier messages that wrote them to find each reply's
   parent. Nested quotes disambiguate messages with identical text.
3. Use pointer jumping to find each message's thread and depth in a logarithmic number of joins.
4. Sort each thread's messages in reply order and render them without their quotes.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from casemart.llm.tasks import annotate, column, ensure_parallelism, store
from casemart.operators.lookup import lookup
from casemart.operators.ranking import first_per_key, number_rows
from casemart.operators.timeline import materialize_range_partitions

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ESCAPE = re.compile(r"^\\(?=[\\ \t]*>)", re.MULTILINE)
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|said):\s*$")

_REPLY_ORDER = ["depth", "sent", "message_id"]
_PARSED_SCHEMA = (
    "body string, written array<binary>, "
    "quoted array<struct<key: binary, level: int, in_context: boolean, length: int>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a chat turn. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    default_role: str = "user"

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn, inserting a space into embedded delimiters to prevent turn injection."""
        parts = [coalesce(role, lit(self.default_role)), text]
        for tag in (self.before_role.strip(), self.after_text.strip()):
            if len(tag) > 1:
                parts = [
                    replace(p, lit(tag), lit(f"{tag[0]} {tag[1:]}")) for p in parts
                ]
        prefix, separator, suffix = map(
            lit, (self.before_role, self.after_role, self.after_text)
        )
        return concat(prefix, parts[0], separator, parts[1], suffix)


def link_replies(
    messages: DataFrame,
    *,
    id_column: str = "message_id",
    sent_column: str = "sent",
    role_column: str = "role",
    text_column: str = "text",
    topic_column: str | None = None,
) -> DataFrame:
    """Link each message to its parent and thread by matching quoted paragraphs.

    Returns one row per message with `thread_id`, `message_id`, `parent_id`, `depth`, `sent`,
    `role`, `text` and `topic` (cast to string). `text` excludes quotes and their "... wrote:"
    attribution lines. As in Markdown, a backslash escapes a leading `>`.

    Ids are integers. Messages are ordered by `sent`, nulls first, and then by id. A quoted
    paragraph matches the latest earlier message in the same topic that wrote it, and an empty
    quote matches the latest one with an empty body.
    The parent comes from the outermost matching quote level, so a reply to a missing message links
    to its grandparent. Matches within a level are ranked by whether their own quotes also match,
    then by longest paragraph, then by latest message. `thread_id` is the root message's id.

    Rows with a null id are dropped. Rows are deduplicated by id, keeping the first by `sent`, role
    and unquoted text. Null text is treated as empty, and a null topic as a topic of its own. Other
    columns are ignored, text is never truncated, and empty input gives empty output. Quotes make up
    most of a mail archive, so they are hashed map-side and their text is never shuffled.
    """
    topic = (
        column(topic_column).cast("string")
        if topic_column
        else lit(None).cast("string")
    )
    rows = messages.select(
        column(id_column).cast("bigint").alias("message_id"),
        column(sent_column).alias("sent"),
        column(role_column).alias("role"),
        column(text_column).alias("text"),
        topic.alias("topic"),
    ).filter("message_id IS NOT NULL")
    parsed = annotate(
        ensure_parallelism(rows),
        [col("text"), col("topic")],
        _parse_messages,
        _PARSED_SCHEMA,
    )
    parsed = _deduplicate_by_id(store(parsed.drop("text"), "messages"))

    ancestry = _find_roots(store(_find_parents(parsed), "parents"))
    return parsed.join(ancestry, "message_id", "left").selectExpr(
        "coalesce(ancestor, message_id) AS thread_id",
        "message_id",
        "parent_id",
        "coalesce(depth, 0) AS depth",
        "sent",
        "role",
        "body AS text",
        "topic",
    )


def format_conversations(
    replies: DataFrame, template: ChatTemplate = ChatTemplate(), *, max_turns: int = 256
) -> DataFrame:
    """Render the output of `link_replies` as conversations.

    Returns `thread_id`, `part`, `n_turns`, `message_ids`, `parent_ids`, `text` and `topic`.

    Turns are ordered by depth, `sent` and id, so each comes after its parent. Threads longer than
    `max_turns` are split into parts, which bounds row and task size without dropping turns. A null
    role uses the template's default, and an empty message becomes an empty turn. Messages may be
    filtered out beforehand, including a thread's root.
    """
    if max_turns < 1:
        raise ValueError("a part needs at least one turn")
    replies = replies.select(
        "thread_id", *_REPLY_ORDER, "parent_id", "role", "text", "topic"
    )
    replies = store(replies, "replies")
    overflow = store(_split_long_threads(replies, max_turns), "parts")
    parts = (
        lookup(replies, overflow, ["message_id"])
        .fillna({"part": 0})
        .groupBy("thread_id", "part")
    )
    turn = template.render(col("role"), col("text")).alias("text")
    turns = sort_array(collect_list(struct(*_REPLY_ORDER, "parent_id", turn)))
    return parts.agg(turns.alias("turns"), F.min("topic").alias("topic")).selectExpr(
        "thread_id",
        "part",
        "bigint(size(turns)) AS n_turns",
        "turns.message_id AS message_ids",
        "turns.parent_id AS parent_ids",
        "array_join(turns.text, '') AS text",
        "topic",
    )


def split_quotes(text: str) -> tuple[str, dict[int, list[str]]]:
    """Return the unquoted body and the normalised paragraphs by quote level (0 is unquoted)."""
    lines = []
    for line in text.replace("\r\n", "\n").split("\n"):
        markers = _QUOTE_MARKS.match(line)
        lines.append((markers[0].count(">"), line[markers.end() :]))
    runs = [
        (level, [line for _, line in run])
        for level, run in groupby(lines, lambda x: x[0])
    ]

    body_blocks, paragraphs = [], {}
    for (level, run), (next_level, _) in zip(runs, [*runs[1:], (0, [])], strict=True):
        block = "\n".join(run).rstrip()
        if next_level > level and _ATTRIBUTION.search(block[-16:]):
            block = block.rpartition("\n")[0].rstrip()
        if level == 0 and block:
            body_blocks.append(_ESCAPE.sub("", block.lstrip("\n")))
        paragraphs.setdefault(level, [])
        for has_text, group in groupby(
            block.split("\n"), lambda line: bool(line.strip())
        ):
            if has_text:
                normalised = unicodedata.normalize("NFKC", " ".join(group)).casefold()
                paragraphs[level].append(" ".join(normalised.split()))
    return "\n\n".join(body_blocks), {
        level: texts or [""] for level, texts in paragraphs.items()
    }


def _parse_messages(texts: pa.Array, topics: pa.Array) -> list[tuple]:
    return list(zip(*map(_parse_message, texts.to_pylist(), topics.to_pylist())))


def _parse_message(
    text: str | None, topic: str | None
) -> tuple[str, list[bytes], list[tuple]]:
    """Return the body and the join keys of the unquoted and quoted paragraphs.

    Each paragraph is hashed with the topic, and again with any text its author quoted as context.
    """
    body, paragraphs = split_quotes(text or "")
    topic_seed = xxhash.xxh3_64_intdigest(repr(topic).encode())
    written, quoted = [], []
    for level, passages in paragraphs.items():
        seeds = {False: topic_seed}
        if level + 1 in paragraphs:
            seeds[True] = xxhash.xxh3_64_intdigest(
                "\n".join(paragraphs[level + 1]).encode(), topic_seed
            )
        for passage in dict.fromkeys(passages):
            for in_context, seed in seeds.items():
                key = xxhash.xxh3_128_digest(passage.encode(), seed)
                if level == 0:
                    written.append(key)
                else:
                    quoted.append((key, level, in_context, len(passage)))
    return body, written, quoted


def _deduplicate_by_id(parsed: DataFrame) -> DataFrame:
    """Keep one row per id. Ids are counted first so that only duplicates need a full-row sort."""
    key = ["message_id"]
    duplicate_ids = store(
        parsed.groupBy(key).count().filter("count > 1").select(key), "repeated"
    )
    duplicates = lookup(parsed, duplicate_ids, key, "left_semi")
    first_rows = first_per_key(
        duplicates, key, ["sent", "role", "body", "written", "quoted"]
    )
    return lookup(parsed, duplicate_ids, key, "left_anti").union(
        store(first_rows, "firsts")
    )


def _split_long_threads(replies: DataFrame, max_turns: int) -> DataFrame:
    """Return the `part` of each message beyond part 0. Only long threads need row numbers."""
    turns = replies.select("message_id", "thread_id", "depth", "sent")
    long_ids = (
        turns.groupBy("thread_id")
        .count()
        .filter(f"count > {max_turns}")
        .select("thread_id")
    )
    turns = lookup(turns, store(long_ids, "long"), ["thread_id"], "left_semi")
    numbered = number_rows(turns, ["thread_id", *_REPLY_ORDER], "number")
    offsets = store(
        numbered.groupBy("thread_id").agg(F.min("number").alias("start")), "starts"
    )
    part = f"(number - start) DIV {max_turns} AS part"
    return (
        numbered.join(offsets, "thread_id")
        .selectExpr("message_id", part)
        .filter("part > 0")
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find each reply's parent with a range-partitioned as-of join.

    This avoids a many-to-many join on paragraphs that many messages write and quote.
    """
    position = struct("sent", "message_id").alias("place")
    written = parsed.select(
        position, explode("written").alias("key"), lit(True).alias("writes")
    )
    quotes = parsed.select(position, inline("quoted"), lit(False).alias("writes"))
    order = ["key", "place", "writes"]
    partitioned, num_partitions = materialize_range_partitions(
        quotes.unionByName(written, allowMissingColumns=True), order
    )

    # One row per partition, so both this window and the broadcast are bounded.
    writer = F.max(when(col("writes"), struct("key", "place")))
    preceding = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carryover = partitioned.groupBy("_slice").agg(
        F.max(writer).over(preceding).alias("carried")
    )
    running = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        partitioned.repartitionById(num_partitions, "_slice")
        .withColumn("writer", writer.over(running))
        .join(broadcast(carryover), "_slice")
        .withColumn("writer", coalesce("writer", "carried"))
        .filter("NOT writes AND writer.key = key")
        .selectExpr("*", "place.message_id", "writer.place AS original")
    )
    best = "max(struct(-level, in_context, length, original)).original.message_id AS parent_id"
    return matches.groupBy("message_id").agg(expr(best))


def _find_roots(parents: DataFrame) -> DataFrame:
    """Add each reply's root `ancestor` and `depth`. Each iteration doubles the distance covered."""
    state = parents.selectExpr(
        "*", "parent_id AS ancestor", "1L AS depth", "false AS arrived"
    )
    while not state.filter("NOT arrived").isEmpty():
        ancestors = state.selectExpr("message_id AS ancestor", "struct(*) AS above")
        updated = state.filter("NOT arrived").join(ancestors, "ancestor", "left")
        updated = updated.selectExpr(
            "message_id",
            "parent_id",
            "coalesce(above.ancestor, ancestor) AS ancestor",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.arrived, true) AS arrived",
        )
        state = store(updated.union(state.filter("arrived")), "ancestors")
    return state.drop("arrived")
