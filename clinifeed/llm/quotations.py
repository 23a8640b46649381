"""Reconstruct conversation threads from messages that use ``>`` quoting, as in email and forums.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are
deduplicated on these four columns. Null text is treated as empty, null turns sort last, ties on
turn are broken by a content hash, and all rows with a null ``conv_id`` form one conversation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.llm.columns import let, map_pairs, slice_range, text_or_empty
from clinifeed.llm.lookups import filter_by_keys, join_lookup
from clinifeed.operators.joins import build_hot_key_predicate, skew_safe_join
from clinifeed.operators.numbering import compute_id_blocks, add_row_number_by_blocks
from clinifeed.sources.workspace import materialize, new_folder

QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)++"
ATTRIBUTION_PATTERN = r"(?i)\b(?:wrote|writes|said|schrieb|a écrit|escribió)\s?:\s*$"
CODE_FENCE_PATTERN = r"\n(?=```)"
SENTENCE_END_PATTERN = r"(?<=[.!?])\s|\n[ \t]*+\n"

# Shorter passages, such as "Yes.", are too generic to attribute to a source message.
MIN_PASSAGE_CHARS = 6
MESSAGES_PER_PART = 256

_LAST_TURN = 2**63 - 1


def link_quotations(messages: DataFrame) -> DataFrame:
    """Return one row per message, with quotes stripped from ``text`` and thread columns added.

    Each quoted line or sentence is matched to the earliest message in the conversation that wrote
    it, ignoring case, punctuation and line wrapping. The parent is the most-quoted earlier message
    at the shallowest quote level, with ties going to the latest. ``reply_to`` is the parent's turn
    and ``quote_level`` is that level; both are null if no quote matches. ``thread`` is the turn of
    the thread's root and ``depth`` is the distance from it. ``position`` is a 1-based row number
    ordered by thread and then turn, so every reply follows its parent.
    """
    folder = new_folder(messages.sparkSession, "quotations")
    parsed = materialize(_parse_messages(messages), folder)
    replies = materialize(_find_reply_parents(parsed, folder), folder)
    threads = replies.join(_find_thread_roots(replies, folder), "id").selectExpr(
        "id", "parent.turn AS reply_to", "quote_level", "root.turn AS thread", "depth"
    )
    threaded = join_lookup(parsed, materialize(threads, folder), "id", "left").select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.nullif("reply_to", F.lit(_LAST_TURN)).alias("reply_to"),
        "quote_level",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("thread", "message.turn").alias("thread"),
        "message",
        "conversation",
    )
    blocks = [
        *compute_id_blocks("thread"),
        F.col("thread"),
        compute_id_blocks("message.turn")[-1],
    ]
    numbered = add_row_number_by_blocks(
        threaded,
        "position",
        blocks,
        ["thread", "message"],
        within=["conversation"],
        only_split=build_hot_key_predicate(parsed, "conversation"),
    )
    thread = F.nullif("thread", F.lit(_LAST_TURN))
    return numbered.withColumn("thread", thread).drop("message", "conversation")


def format_conversations(
    linked_messages: DataFrame, part_messages: int = MESSAGES_PER_PART
) -> DataFrame:
    """Format linked messages as ChatML ``text`` and a ``messages`` array, both in reply order.

    Long conversations are split into numbered parts to bound row size. A null role is rendered
    as ``unknown``.
    """

    def render_message(message: Column) -> Column:
        role = F.coalesce(message["role"], F.lit("unknown"))
        return F.format_string("<|im_start|>%s\n%s<|im_end|>", role, message["text"])

    fields = (
        "position",
        "turn",
        "role",
        "text",
        "reply_to",
        "quote_level",
        "thread",
        "depth",
    )
    part = F.floor((F.col("position") - 1) / part_messages).alias("part")
    parts = linked_messages.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count("quote_level").alias("n_replies"),
        F.sort_array(F.collect_list(F.struct(*fields))).alias("messages"),
    )
    return parts.withColumn(
        "text", F.array_join(F.transform("messages", render_message), "\n")
    )


def split_quote_blocks(text: Column) -> Column:
    """Group consecutive lines by quote ``level``, stripping the quote markers from their ``text``.

    Level 0 is unquoted text. Fenced code is never treated as a quote. Attribution lines above a
    quote, such as "Ann wrote:", are dropped.
    """

    def parse_segment(segment: Column, segment_index: Column) -> Column:
        def parse_line(line: Column) -> Column:
            markers = F.when(
                segment_index % 2 == 0, F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
            ).otherwise("")
            return let(
                markers,
                lambda prefix: F.struct(
                    F.regexp_count(prefix, F.lit(">")).alias("level"),
                    F.substr(line, F.length(prefix) + 1).alias("text"),
                ),
            )

        return F.transform(F.split(segment, "\n"), parse_line)

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_line = F.get(lines, i + 1)
            next_is_blank = (next_line["level"] == line["level"]) & (
                F.trim(next_line["text"]) == ""
            )
            next_level = F.when(next_is_blank, F.get(lines, i + 2)).otherwise(
                next_line
            )["level"]
            precedes_quote = F.coalesce(next_level > line["level"], F.lit(False))
            return precedes_quote & line["text"].rlike(ATTRIBUTION_PATTERN)

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    def group_into_blocks(lines: Column) -> Column:
        def mark_block_start(line: Column, i: Column) -> Column:
            return F.when(~line["level"].eqNullSafe(F.get(lines, i - 1)["level"]), i)

        def build_block(start: Column, end: Column) -> Column:
            block_text = F.array_join(slice_range(lines, start, end)["text"], "\n")
            return F.struct(
                lines[start]["level"].alias("level"), block_text.alias("text")
            )

        starts = F.filter(F.transform(lines, mark_block_start), lambda i: i.isNotNull())
        return map_pairs(F.concat(starts, F.array(F.size(lines))), build_block)

    segments = F.split(
        F.concat(F.lit("\n"), F.regexp_replace(text, r"\r\n?", "\n")),
        CODE_FENCE_PATTERN,
    )
    return let(
        let(F.flatten(F.transform(segments, parse_segment)), drop_attributions),
        group_into_blocks,
    )


def _digest(*values: Column | str) -> Column:
    return F.md5(F.to_json(F.struct(*values)))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, add key columns and separate unquoted ``text`` from ``quotes``."""
    turn = F.col("turn").cast("bigint").alias("turn")
    deduped = messages.select(
        "conv_id", turn, "role", text_or_empty().alias("text")
    ).distinct()
    keyed = deduped.withColumns(
        {"id": _digest(*deduped.columns), "blocks": split_quote_blocks(F.col("text"))}
    )
    unquoted_text = F.array_join(
        F.filter("blocks", lambda block: block["level"] == 0)["text"], "\n"
    )
    return keyed.withColumns(
        {
            "conversation": _digest("conv_id"),
            "message": F.struct(
                F.coalesce("turn", F.lit(_LAST_TURN)).alias("turn"), "id"
            ),
            "text": F.btrim(unquoted_text, F.lit("\n")),
            "quotes": F.filter("blocks", lambda block: block["level"] > 0),
        }
    ).drop("blocks")


def _explode_passages(blocks: DataFrame) -> DataFrame:
    """Explode ``text`` into lines and sentences, each keyed by a hash scoped to ``conversation``."""
    fragments = F.concat(F.split("text", "\n"), F.split("text", SENTENCE_END_PATTERN))
    normalized = F.transform(
        fragments, lambda x: F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}]+", "")
    )
    passage_hash = F.unhex(F.md5(F.concat("conversation", "plain")))
    return (
        blocks.withColumn("plain", F.explode(F.array_distinct(normalized)))
        .withColumns({"chars": F.length("plain"), "passage": passage_hash})
        .filter(F.col("chars") >= MIN_PASSAGE_CHARS)
    )


def _find_reply_parents(parsed: DataFrame, folder: str) -> DataFrame:
    """Return ``id``, ``parent`` and ``quote_level`` for each reply.

    Each passage has a single source message, so the join does not fan out.
    """
    quotes = parsed.select("id", "message", "conversation", F.inline("quotes"))
    conversations_with_quotes = materialize(
        quotes.select("conversation").distinct(), folder
    )
    original_passages = _explode_passages(
        filter_by_keys(parsed, F.col("conversation"), conversations_with_quotes)
    )
    sources = original_passages.groupBy("passage").agg(F.min("message").alias("parent"))
    matches = skew_safe_join(
        _explode_passages(quotes), sources, "passage", "inner", spread_by="id"
    )
    earlier_matches = matches.filter(F.col("parent") < F.col("message"))
    candidates = earlier_matches.groupBy("id", "level", "parent").agg(
        F.sum("chars").alias("chars")
    )
    best_parent = F.max(F.struct(-F.col("level"), "chars", "parent"))["parent"]
    return candidates.groupBy("id").agg(
        best_parent.alias("parent"), F.min("level").alias("quote_level")
    )


def _find_thread_roots(replies: DataFrame, folder: str) -> DataFrame:
    """Return ``id``, ``root`` and ``depth`` for each reply.

    Uses pointer jumping, so each iteration doubles the distance covered.
    """
    ancestors = replies.selectExpr("id", "parent AS root", "1L AS depth")
    active = ancestors
    while not active.isEmpty():
        first_hop = ancestors.withColumn("via", F.col("root.id"))
        second_hop = ancestors.toDF("via", "further", "more")
        updated = skew_safe_join(
            first_hop, second_hop, "via", "left", spread_by="id"
        ).selectExpr(
            "id",
            "coalesce(further, root) AS root",
            "depth + coalesce(more, 0) AS depth",
            "more",
        )
        updated = materialize(updated, folder)
        ancestors = updated.drop("more")
        active = updated.filter("more IS NOT NULL")
    return ancestors
