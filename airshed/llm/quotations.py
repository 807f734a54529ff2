"""Thread email and forum messages into chat conversations by matching quotes, using only built-in Spark functions.

Paragraphs are classified by quote level (the number of ``>`` markers). Each paragraph, line and sentence is normalized
to its letters and digits and hashed, so a quote still matches after being trimmed or rewrapped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.text import ascii_lower, let, null_to_empty
from airshed.operators.joins import join_skewed_lookup
from airshed.scratch import materialize

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_ATTRIBUTION = r"(?dm)^.*+(?<=wrote:|writes:)\n(?=\s*>)"
_QUOTED_LINE = r"(?dm)^[ \t]*+>.*+\n?"
# Consecutive non-blank lines with the same quote prefix.
_PARAGRAPH = r"(?dm)^([ \t>]*+).++(?:\n\1(?![ \t>]).++)*+"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Link ``messages`` (``message_id``, ``forum``, ``sent``, ``role``, ``text``) into reply chains.

    Returns those columns, with quotes and their "... wrote:" attribution lines stripped from the text, plus:

    - ``parent_id``: the earlier message in the same forum that it quotes most, at the outermost level with a match
      (``quote_level``). A passage is credited to all of its authors, and ties go to the latest message.
    - ``conversation`` and ``turn``: the root of its chain and its distance from that root. The earliest reply continues
      a chain and later replies start new ones, so each turn answers the previous turn.

    Messages are ordered by ``sent`` and then by id, nulls first. A null forum is treated as its own forum, and null
    text as empty. Rows are deduplicated on the five input columns; other columns are ignored.
    """
    message_key = F.struct(
        "sent", "message_id", F.xxhash64("forum", "role", "text").alias("content")
    )
    cleaned_text = F.regexp_replace(
        F.regexp_replace(null_to_empty(F.col("text")), r"\r\n?", "\n"), _ATTRIBUTION, ""
    )
    unquoted_text = F.btrim(F.regexp_replace("text", _QUOTED_LINE, ""), F.lit("\n"))
    parsed = messages.select(
        message_key.alias("message"), "forum", "role", cleaned_text.alias("text")
    ).select(
        "message",
        "forum",
        "role",
        unquoted_text.alias("text"),
        _extract_passages(F.col("text"), F.col("forum")).alias("passages"),
    )
    parsed = materialize(parsed, "parsed-messages")
    parents = materialize(
        _find_parents(parsed.select("message", F.inline("passages"))), "replies"
    )
    reply_links = parents.join(_chain_positions(parents), "message", "left")
    return (
        parsed.drop("passages")
        .dropDuplicates(["message"])
        .join(reply_links, "message", "left")
        .select(
            "message.message_id",
            "forum",
            "message.sent",
            "role",
            "text",
            F.col("parent.message_id").alias("parent_id"),
            "quote_level",
            F.coalesce("start", "message").alias("conversation"),
            F.coalesce("turn", F.lit(0)).alias("turn"),
        )
    )


def format_chats(
    threaded: DataFrame, max_turns: int = 64, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Format the conversations from ``thread_messages`` as one row per ``part`` of up to ``max_turns`` turns.

    Each row has the ``forum``, the id of the conversation's ``first_message``, the ordered ``turns``, and their ``text``
    rendered by applying ``template`` to each role and text. Null roles become "unknown". No turns are dropped.
    """
    turn_struct = F.struct(
        "turn", "message_id", F.coalesce("role", F.lit("unknown")).alias("role"), "text"
    )
    parts = threaded.groupBy(
        "forum", "conversation", F.floor(F.col("turn") / max_turns).alias("part")
    )
    rendered_turns = F.transform(
        "turns", lambda turn: F.format_string(template, turn.role, turn.text)
    )
    return parts.agg(F.sort_array(F.collect_list(turn_struct)).alias("turns")).select(
        "forum",
        F.col("conversation.message_id").alias("first_message"),
        "part",
        "turns",
        F.array_join(rendered_turns, "").alias("text"),
    )


def _extract_passages(text: Column, forum: Column) -> Column:
    """Return the quote ``level``, ``passage`` hash and ``length`` of each paragraph, line and sentence."""

    def split_passages(normalized: Column) -> Column:
        lines = F.split(F.regexp_replace(normalized, "[.!?]", ""), "\n")
        sentences = F.split(F.replace(normalized, F.lit("\n")), "[.!?]")
        return F.array_remove(
            F.array_union(F.array_append(lines, F.array_join(lines, "")), sentences), ""
        )

    def parse_paragraph(paragraph: Column) -> Column:
        normalized = F.regexp_replace(
            ascii_lower(paragraph), r"[^\p{L}\p{N}.!?\n]+", ""
        )
        quote_level = F.regexp_count(
            F.regexp_extract(paragraph, r"^[ \t>]*", 0), F.lit(">")
        )
        return let(
            quote_level,
            lambda level: F.transform(
                let(normalized, split_passages),
                lambda passage: to_struct(level, passage),
            ),
        )

    def to_struct(level: Column, passage: Column) -> Column:
        passage_hash = F.xxhash64(forum, passage)
        return F.struct(
            level.alias("level"),
            passage_hash.alias("passage"),
            F.length(passage).alias("length"),
        )

    return F.flatten(
        F.transform(F.regexp_extract_all(text, F.lit(_PARAGRAPH), 0), parse_paragraph)
    )


def _find_parents(passages: DataFrame) -> DataFrame:
    """Find each reply's ``parent``, with the same result as scoring every earlier author of every quoted passage.

    Two likely candidates are scored first as a baseline, and the rest are pruned by prefix filtering. With passages
    ordered rarest first, the suffix sum of their lengths (``reach``) bounds the score of an author who has none of the
    preceding passages. A passage's authors are considered only if that bound would beat the baseline, so a common
    signature doesn't cause a cross join between the messages that quote it and those that wrote it.
    """
    authored = passages.filter("level = 0").select(
        "passage", F.col("message").alias("parent")
    )
    author_stats = authored.groupBy("passage").agg(
        F.min("parent").alias("first"), F.count("*").alias("n_writers")
    )
    matched = join_skewed_lookup(
        passages.filter("level > 0"), author_stats, ["passage"]
    ).filter("first < message")
    reply_window = Window.partitionBy("message")
    outermost = (
        matched.withColumn("least", F.min("level").over(reply_window))
        .filter("level = least")
        .drop("least")
    )
    score_bound = F.sum("length").over(
        reply_window.orderBy(F.desc("n_writers"), "length", "passage")
    )
    quotes = materialize(outermost.withColumn("reach", score_bound), "quotations")

    shared_quotes = quotes.filter("n_writers > 1").drop("first")
    authors = join_skewed_lookup(
        authored, shared_quotes.select("passage").distinct(), ["passage"], "left_semi"
    )
    authors = materialize(authors.distinct(), "shared-passages")
    single_author_quotes = quotes.filter("n_writers = 1").withColumnRenamed(
        "first", "latest"
    )
    quotes = single_author_quotes.unionByName(
        materialize(_with_latest_author(shared_quotes, authors), "shared-quotations")
    )

    candidate_stats = quotes.groupBy("message", "latest").agg(
        F.sum("length").alias("length"), F.max("reach").alias("reach")
    )
    top_authors = F.array(
        *(F.max(F.struct(metric, "latest")).latest for metric in ("length", "reach"))
    )
    initial_candidates = candidate_stats.groupBy("message").agg(
        F.explode(F.array_distinct(top_authors)).alias("parent")
    )
    baseline = materialize(
        _select_best_candidates(_score_candidates(initial_candidates, quotes, authors)),
        "likely-parents",
    )
    unresolved = quotes.join(baseline.drop("level"), "message")
    unresolved = unresolved.filter(
        "reach > quoted OR reach = quoted AND latest > parent"
    )
    extra_candidates = materialize(
        _find_candidate_parents(
            materialize(unresolved, "unsettled-quotations"), authors
        ),
        "rival-parents",
    )
    best = _select_best_candidates(
        baseline.unionByName(_score_candidates(extra_candidates, quotes, authors))
    )
    return best.selectExpr("message", "parent", "level AS quote_level")


def _find_candidate_parents(quotes: DataFrame, authors: DataFrame) -> DataFrame:
    """Return the earlier authors of the quoted passages as ``parent`` candidates for each quoting ``message``.

    Authors with the same set of shared passages (e.g. duplicates) are grouped into one ``kind``, since only the latest
    in a group can win on those passages.
    """
    author_groups = materialize(
        authors.groupBy("parent").agg(F.bit_xor("passage").alias("kind")),
        "writer-kinds",
    )
    group_passages = (
        authors.join(author_groups, "parent").select("passage", "kind").distinct()
    )
    quoted_groups = (
        join_skewed_lookup(
            quotes.select("message", "passage"), group_passages, ["passage"]
        )
        .select("message", "kind")
        .distinct()
    )
    # Treat each group's set of passages as a single passage for the lookup.
    latest_per_group = _with_latest_author(
        *(
            df.withColumnRenamed("kind", "passage")
            for df in (quoted_groups, author_groups)
        )
    )
    candidates = latest_per_group.select("message", "latest").union(
        quotes.select("message", "latest")
    )
    return (
        candidates.filter("latest IS NOT NULL")
        .withColumnRenamed("latest", "parent")
        .distinct()
    )


def _with_latest_author(quotes: DataFrame, authors: DataFrame) -> DataFrame:
    """Add ``latest``, the most recent author of each quoted passage before the quoting message (an as-of join).

    Occurrences are range-partitioned to avoid skew on common passages, and the latest author is carried forward from
    earlier partitions.
    """
    occurrences = quotes.unionByName(
        authors.withColumn("message", F.col("parent")), allowMissingColumns=True
    )
    occurrences = occurrences.repartitionByRange("passage", "message").withColumn(
        "part", F.spark_partition_id()
    )
    occurrences = materialize(occurrences, "passage-uses")
    preceding_window = (
        Window.partitionBy("passage")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_partition = occurrences.groupBy("passage", "part").agg(
        F.max("parent").alias("parent")
    )
    carried_forward = latest_per_partition.select(
        "passage", "part", F.max("parent").over(preceding_window).alias("carried")
    )
    # Nulls sort first, so a message that both quotes and writes a passage can't match itself.
    partition_window = Window.partitionBy("passage", "part").orderBy(
        "message", "parent"
    )
    latest = F.coalesce(
        F.max("parent").over(
            partition_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "carried",
    )
    with_latest = occurrences.join(carried_forward, ["passage", "part"]).withColumn(
        "latest", latest
    )
    return with_latest.filter("parent IS NULL").select(*quotes.columns, "latest")


def _score_candidates(
    candidates: DataFrame, quotes: DataFrame, authors: DataFrame
) -> DataFrame:
    """Score each candidate ``parent`` by the total length of the quoted passages that it wrote (``quoted``)."""
    pairs = candidates.join(quotes, "message")
    latest_matches = pairs.filter("parent = latest")
    earlier_matches = join_skewed_lookup(
        pairs.filter("n_writers > 1 AND parent < latest"),
        authors,
        ["passage", "parent"],
        "left_semi",
    )
    return (
        latest_matches.unionByName(earlier_matches)
        .groupBy("message", "parent", "level")
        .agg(F.sum("length").alias("quoted"))
    )


def _select_best_candidates(scores: DataFrame) -> DataFrame:
    best = F.max(F.struct("quoted", "parent", "level")).alias("best")
    return scores.groupBy("message").agg(best).select("message", "best.*")


def _chain_positions(parents: DataFrame) -> DataFrame:
    """Compute the ``start`` and ``turn`` of each message that continues a chain, using pointer jumping.

    In each iteration, a message ``stride`` turns from its target adopts that target's pointer, doubling the stride.
    No two messages in a chain look up the same target, so a long chain doesn't create a hot key.
    """
    first_replies = parents.groupBy(F.col("parent").alias("start")).agg(
        F.min("message").alias("message")
    )
    positions = materialize(
        first_replies.withColumn("turn", F.lit(1).cast("bigint")), "chains"
    )
    stride = 1
    while not (active := positions.filter(F.col("turn") == stride)).isEmpty():
        next_hops = positions.selectExpr(
            "message AS start", "start AS further", "turn AS more"
        )
        updated = active.join(next_hops, "start", "left").selectExpr(
            "coalesce(further, start) AS start",
            "message",
            "turn + coalesce(more, 0) AS turn",
        )
        positions = materialize(
            positions.filter(F.col("turn") < stride)
            .unionByName(updated)
            .hint("rebalance"),
            "chains",
        )
        stride *= 2
    return positions
