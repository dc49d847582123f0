"""Reconstruct conversation threads from messages that quote each other with `>` markers, as in email and forums.

Only built-in DataFrame and SQL functions are used. Messages are assigned IDs once, ordered by conversation and turn.
Reply linking operates on those IDs and on hashes, and the message text is joined back in the final step.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.tables import stage_and_clean_up
from matchlake.operators.forest import find_roots
from matchlake.operators.ordering import with_prefix_max, top_per_group
from matchlake.operators.partitioning import (
    fits_broadcast,
    hot_key_threshold,
    join_group_summaries,
)
from matchlake.scratch import stage

# Passages with at least this many letters and digits are attributed to the first message that wrote them.
# Shorter passages must have exactly one earlier source.
MIN_DISTINCTIVE_CHARS = 16
MESSAGES_PER_PART = 64

# These patterns treat only LF as a line terminator. All but the first expect quote markers stripped of whitespace.
QUOTE_MARKER_PATTERN = r"(?md)(?:^|\G)[ \t]*+>[ \t]*+"
ATTRIBUTION_PATTERN = r"(?mdi)^(>*+)(?=.*+(?<=[: \t])).*\b(?:wrote|writes|schrieb|écrit|escribió) ?:[ \t]*+\n(?=(?:\1\n)*+\1>)"
QUOTED_LINE_PATTERN = r"(?md)^>.*+\n?"
QUOTED_BLOCK_PATTERN = r"(?md)^(>++).*+(?:\n\1(?!>).*+)*+"
SENTENCE_END_PATTERN = r"[.!?](?=\s)|\n(?=[^\S\n]*+\n)"

# Matches a fenced code block or a single line. An unclosed backtick fence extends to the end of the text.
CODE_OR_LINE_PATTERN = r"(?msd)^ {0,3}(?:(`{3,}+)[^`\n]*+\n.*?(?:^ {0,3}\1|\z)|(~{3,}+).*?^ {0,3}\2)[^\n]*+\n?|[^\n]*+\n?"

# Composite key that identifies a message before it is assigned an ID.
CONTENT_KEY = ["conversation", "digest"]
# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
PARTITION_ID_EXPR = "int(shiftright(message, 33))"


def _escape_code_newlines(text: Column) -> Column:
    """Replace line feeds inside fenced code with carriage returns. The input must not contain carriage returns."""
    parts = F.regexp_extract_all(text, F.lit(CODE_OR_LINE_PATTERN), 0)
    escaped = F.array_join(
        F.transform(parts, lambda part: F.regexp_replace(part, r"\n(?!\z)", "\r")), ""
    )
    return F.when(text.contains("```") | text.contains("~~~"), escaped).otherwise(text)


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into its content key, unquoted `text` and `quotes` (blocks of lines at one quote level)."""
    raw_text = F.coalesce("text", F.lit(""))
    text = F.col("text")
    normalized = F.when(
        raw_text.contains("\r"), F.regexp_replace(raw_text, r"\r\n?", "\n")
    ).otherwise(raw_text)
    marked = F.regexp_replace(
        F.regexp_replace(_escape_code_newlines(text), QUOTE_MARKER_PATTERN, ">"),
        ATTRIBUTION_PATTERN,
        "",
    )
    unquoted = F.coalesce(
        F.replace(
            F.regexp_replace("marked", QUOTED_LINE_PATTERN, ""),
            F.lit("\r"),
            F.lit("\n"),
        ),
        text,
    )
    quotes = F.transform(
        F.regexp_extract_all("marked", F.lit(QUOTED_BLOCK_PATTERN), 0),
        lambda block: F.struct(
            F.length(F.regexp_extract(block, "^>+", 0)).alias("level"),
            F.regexp_replace(block, "(?md)^>+", "").alias("text"),
        ),
    )
    df = messages.select("conv_id", "turn", "role", normalized.alias("text"))
    return df.withColumn("marked", F.when(text.contains(">"), marked)).select(
        F.xxhash64("conv_id").alias("conversation"),
        F.xxhash64("turn", "role", F.isnull("role"), text).alias("digest"),
        *("conv_id", "turn", "role"),
        F.btrim(unquoted, F.lit(" \t\n")).alias("text"),
        quotes.alias("quotes"),
    )


def _extract_passages(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each `text` into passages, with a conversation-scoped `passage` hash and the length in `chars`.

    Passages are the full text, its sentences and its lines, ignoring case, whitespace and punctuation, so truncated
    or rewrapped quotes still match. The text is normalized once, before splitting. It contains no carriage returns,
    so that character can serve as the sentence delimiter.
    """
    delimited = F.regexp_replace("text", SENTENCE_END_PATTERN, "$0\r")
    normalized = F.regexp_replace(
        F.replace(F.lower(delimited), F.lit(" ")), r"[^\p{L}\p{N}\r\n]++", ""
    )

    def split_passages(text: Column) -> Column:
        sentences = F.replace(text, F.lit("\n"))
        lines = F.replace(text, F.lit("\r"))
        parts = F.concat(F.split(sentences, "\r"), F.split(lines, "\n"))
        return F.array_union(F.array(F.replace(lines, F.lit("\n"))), parts)

    passages = texts.withColumn(
        "part",
        F.explode_outer(F.flatten(F.transform(F.array(normalized), split_passages))),
    ).filter("part != ''")
    return passages.selectExpr(
        *CONTENT_KEY,
        *passthrough_cols,
        "xxhash64(conversation, part) AS passage",
        "length(part) AS chars",
    )


def _find_quoted_parents(parsed: DataFrame) -> DataFrame:
    """Return the parent's digest (`source`) and the quote `level` for each message that quotes an earlier one."""
    quoted = stage(
        _extract_passages(
            parsed.select(*CONTENT_KEY, "turn", F.inline_outer("quotes")),
            "turn",
            "level",
        )
    )
    conversations_with_quotes = stage(quoted.select("conversation").distinct())
    if fits_broadcast(conversations_with_quotes.count()):
        parsed = parsed.join(
            F.broadcast(conversations_with_quotes), "conversation", "left_semi"
        )
    # Only a passage's first two sources are needed, which avoids join fan-out on very common passages.
    earliest_sources = top_per_group(
        _extract_passages(parsed, "turn").drop("chars").distinct(),
        "passage",
        ["turn", "digest"],
        2,
    )
    originals = earliest_sources.groupBy("passage").agg(
        F.expr("min(turn) AS source_turn"),
        F.expr("min_by(digest, place) AS source"),
        F.expr("min(turn) FILTER (WHERE place = 2) AS second_turn"),
    )
    originals = stage(
        originals.join(quoted.groupBy("passage").count().hint("merge"), "passage")
    )
    matches = join_group_summaries(quoted, originals, "passage", "count").filter(
        f"source_turn < turn AND (chars >= {MIN_DISTINCTIVE_CHARS} OR (second_turn < turn) IS NOT TRUE)"
    )
    candidates = matches.groupBy(*CONTENT_KEY, "level", "source_turn", "source").agg(
        F.sum("chars").alias("chars")
    )
    best = candidates.groupBy(CONTENT_KEY).agg(
        F.expr("max(struct(-level AS shallow, chars, source_turn, source)) AS best")
    )
    return best.selectExpr(
        *CONTENT_KEY, "best.source AS source", "-best.shallow AS level"
    )


def _deduplicate_and_number(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages, count their `copies` and assign each an increasing `message` ID.

    The global sort spreads a long conversation across partitions.
    """
    deduplicated = stage(
        parsed.groupBy(*CONTENT_KEY, "conv_id", "turn").agg(
            F.count("*").alias("copies")
        )
    )
    sorted_messages = deduplicated.orderBy("conversation", "turn", "digest")
    return stage(sorted_messages.withColumn("message", F.monotonically_increasing_id()))


def _with_previous_turn(nodes: DataFrame) -> DataFrame:
    """Add `previous`, a struct of the first `message` ID and the `turn` of the conversation's preceding turn."""
    nodes = nodes.withColumn(
        "moment", F.when(F.col("turn").isNotNull(), F.xxhash64("conversation", "turn"))
    )
    turns = nodes.filter("turn IS NOT NULL").groupBy("conversation", "turn", "moment")
    first_messages = turns.agg(
        F.expr("min(message) AS message"), F.expr("count(*) AS tied")
    ).withColumn("block", F.expr(PARTITION_ID_EXPR))
    with_previous = with_prefix_max(
        first_messages,
        "message",
        F.struct("message", "turn"),
        "previous",
        ["conversation"],
    )
    return join_group_summaries(
        nodes,
        stage(with_previous.select("moment", "tied", "previous")),
        "moment",
        "tied",
    )


def _with_parents(parsed: DataFrame, follow_turns: bool) -> DataFrame:
    """Return messages with their ID, `parent` ID, parent turn (`reply_to`) and `quote_level`, if any."""
    nodes = _deduplicate_and_number(parsed)
    sources = nodes.selectExpr(
        "conversation", "digest AS source", "struct(message, turn) AS quoted"
    )
    quoted_parents = stage(
        stage(_find_quoted_parents(parsed)).join(sources, ["conversation", "source"])
    )
    df, parent_expr = (
        (_with_previous_turn(nodes), "coalesce(quoted, previous)")
        if follow_turns
        else (nodes, "quoted")
    )
    return df.join(quoted_parents, CONTENT_KEY, "left").selectExpr(
        *nodes.columns,
        f"{parent_expr}.message AS parent",
        f"{parent_expr}.turn AS reply_to",
        "level AS quote_level",
    )


def _assign_dialogues(nodes: DataFrame) -> DataFrame:
    """Add `dialogue_id`, the digest of the root of a chain of first replies, and the `position` within that chain.

    Most messages reply to the immediately preceding ID. A window function finds the `head` of each such run, so
    pointer jumping only has to link whole runs.
    """
    partition_window = (
        Window.partitionBy(F.expr(PARTITION_ID_EXPR))
        .orderBy("message")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    head = F.last(
        F.expr("IF(parent <=> message - 1, NULL, struct(message, digest))"), True
    ).over(partition_window)
    runs = stage(
        nodes.withColumns({"head": head["message"], "dialogue_id": head["digest"]})
    )
    first_replies = (
        runs.groupBy("parent")
        .agg(F.min("message").alias("node"))
        .filter("parent != node - 1")
    )
    run_edges = stage(
        first_replies.join(runs.selectExpr("message AS parent", "head"), "parent")
        .selectExpr(
            "stack(2, node, head, parent - head + 1, head, head, 0L) AS (node, parent, length)"
        )
        .groupBy("node")
        .agg(F.min("parent").alias("parent"), F.max("length").alias("length"))
    )
    runs = runs.withColumn("position", F.col("message") - F.col("head"))
    if run_edges.isEmpty():
        return runs
    roots = stage(find_roots(run_edges, "length")).join(
        runs.selectExpr("message AS root", "digest AS root_digest"), "root"
    )
    with_roots = runs.join(
        stage(roots.withColumnRenamed("node", "head")), "head", "left"
    )
    updated_cols = {
        "dialogue_id": F.coalesce("root_digest", "dialogue_id"),
        "position": F.expr("position + nvl(depth, 0)"),
    }
    return with_roots.withColumns(updated_cols).select(runs.columns)


def _join_message_texts(dialogue_rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """Attach the message's `role` and `text` to each row.

    Unless a conversation is too large for one task, both inputs are partitioned by conversation, so rendering needs
    no additional shuffle.
    """
    sizes = dialogue_rows.groupBy("conversation").agg(F.sum("copies").alias("size"))
    max_size, total_size = sizes.agg(F.max("size"), F.sum("size")).first()
    if total_size and max_size > hot_key_threshold(total_size):
        texts = parsed.select(*CONTENT_KEY, "role", "text").dropDuplicates(CONTENT_KEY)
        return dialogue_rows.join(texts.hint("merge"), CONTENT_KEY)
    texts = parsed.select("conv_id", "digest", "role", "text")
    message_window = Window.partitionBy("conv_id", "digest")
    combined = dialogue_rows.unionByName(texts, allowMissingColumns=True).repartition(
        "conv_id"
    )
    content_cols = {
        name: F.first(name, ignorenulls=True).over(message_window)
        for name in ("role", "text")
    }
    return combined.withColumns(content_cols).filter("position IS NOT NULL")


def link_replies(
    messages: DataFrame, follow_turns: bool = True, with_answered: bool = False
) -> DataFrame:
    """Link each message to its parent and order the messages into dialogues, with quotes removed.

    The input has `conv_id`, which scopes quote matching, a chronologically increasing integer `turn`, `role` and
    `text`. A message's parent is the earlier message whose original text it quotes at the shallowest level. Ties are
    broken by the amount of quoted text, then by recency. With `follow_turns`, a message that quotes no known message
    falls back to the preceding turn. The first reply to a message continues its dialogue, and each later reply starts
    a new one. `with_answered` repeats the parent message before each such branch, at position -1.

    The output has `conv_id`, `dialogue_id`, a zero-based `position`, `turn`, `role`, the `text` without quoted lines
    or their "... wrote:" attributions, the parent's turn in `reply_to`, and `quote_level` if the link came from a
    quote. Fenced code is never treated as a quote.

    Duplicate rows collapse into one message, while distinct rows with the same turn are all kept. Null text is treated
    as empty, and long text is not truncated. Null IDs form one conversation, and messages with a null turn stay
    unlinked. Other columns are ignored. Empty input produces an empty result.
    """
    parsed = _parse_messages(messages)
    assignments = stage_and_clean_up(
        messages.sparkSession,
        lambda: _assign_dialogues(stage(_with_parents(parsed, follow_turns))),
    )
    message_cols = [*CONTENT_KEY, "conv_id", "turn", "copies"]
    dialogue_rows = assignments.select(
        *message_cols, "dialogue_id", "position", "reply_to", "quote_level"
    )
    if with_answered:
        branches = assignments.filter("position = 0").selectExpr(
            "parent AS message", "dialogue_id", "-1L AS position"
        )
        branch_parents = stage(
            branches.join(assignments.select("message", *message_cols), "message").drop(
                "message"
            )
        )
        dialogue_rows = dialogue_rows.unionByName(
            branch_parents, allowMissingColumns=True
        )
    return _join_message_texts(dialogue_rows, parsed).select(
        "conv_id",
        "dialogue_id",
        "position",
        "turn",
        "role",
        "text",
        "reply_to",
        "quote_level",
    )


def format_dialogues(
    linked: DataFrame,
    template: str = "<|%s|>\n%s<|end|>\n",
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render the output of `link_replies` as chat `text` by applying the template to each message's role and text.

    Long dialogues are split into multiple rows, numbered by `part`, to bound the row size. Each row also has its
    ordered `turns`, the parent turn of its first message (`reply_to`), and the number of messages linked by a quote
    (`n_quoting`). A null role is rendered as "unknown".
    """
    rendered = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("text")
    parts = linked.groupBy(
        "conv_id",
        "dialogue_id",
        F.expr(f"int(position div {messages_per_part}) AS part"),
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("position", "turn", "reply_to", rendered))
        ).alias("said"),
        F.count("quote_level").alias("n_quoting"),
    )
    return parts.selectExpr(
        "* EXCEPT (said)",
        "said[0].reply_to AS reply_to",
        "said.turn AS turns",
        "concat_ws('', said.text) AS text",
    )
