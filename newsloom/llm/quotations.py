"""Reconstruct conversations from mail and forum posts by inferring reply links from quotes, then stripping the quotes.

The input schema is ``(message_id, board, sent, role, text)``. A reply's parent must be an earlier message on the same
``board``, which may be a mailing list, a forum or a single chat. The first three columns may be of any sortable type.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_union,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    format_string,
    get,
    greatest,
    ifnull,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.functions.columns import let, evaluate_once
from newsloom.operators.joins import Lookup, find_hot_keys, salted_join
from newsloom.operators.ordering import with_row_numbers
from newsloom.session import materialize

#: Format string for one turn, taking its role and text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKS = r"^[ \t]*+(?:>[> \t]*+)?"
_ATTRIBUTION = r"(?i)\b(?:wrote|writes|schrieb\b[^:]*|a écrit|escribió)\s*:\s*$"
_PASSAGE_END = r"\n|(?<=[.!?])\s|(?<=[。！？])"

# Maximum number of messages whose rows can share a window partition.
_BLOCK_MESSAGES = 65_536

# The reply tree stores only a few numbers per message, so it needs far fewer tasks than the texts do.
_STEPS_PER_TASK = 50_000


def parse_quotes(text: Column) -> Column:
    """Parse each line into ``(depth, text)``: the number of leading ``>`` markers and the line without them.

    Attribution lines that introduce a deeper quote, such as "On Monday, Kim wrote:", have no author and are dropped.
    """

    def parse_line(line: Column) -> Column:
        depth = regexp_count(regexp_extract(line, _QUOTE_MARKS, 0), lit(">"))
        return struct(
            depth.alias("depth"),
            regexp_replace(line, r"^[ \t]*+>[> \t]*+", "").alias("text"),
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, index: Column) -> Column:
            next_line = get(lines, index + 1)
            after_next = get(lines, index + 2)
            precedes_quote = (
                greatest(
                    next_line["depth"],
                    when(next_line["text"] == "", after_next["depth"]),
                )
                > line["depth"]
            )
            return coalesce(precedes_quote, lit(False)) & line["text"].rlike(
                _ATTRIBUTION
            )

        return F.filter(lines, lambda line, index: ~is_attribution(line, index))

    return let(
        transform(split(coalesce(text, lit("")), r"\r?\n"), parse_line),
        drop_attributions,
    )


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Return ``(number, depth, key, weight)`` for each sentence at each quote depth and for each unquoted line.

    Mail clients rewrap quotes, so lines at the same depth are joined first. Case, whitespace and punctuation are
    ignored. Passages are deduplicated per message and depth.
    """
    depth_lines = expr(
        r"transform(lines, l -> if(l.depth = depth AND trim(l.text) != '', l.text, '\n'))"
    )
    sentences = split(array_join(depth_lines, " "), _PASSAGE_END)
    unquoted_lines = expr("filter(lines, l -> l.depth = depth AND depth = 0).text")
    passages = array_union(sentences, unquoted_lines)
    normalized = transform(
        passages, lambda passage: lower(regexp_replace(passage, r"[^\p{L}\p{N}]+", ""))
    )
    return (
        messages.selectExpr(
            "number", "board", "lines", "explode(array_distinct(lines.depth)) AS depth"
        )
        .select(
            "number",
            "board",
            "depth",
            explode(array_distinct(normalized)).alias("plain"),
        )
        .filter("plain != ''")
        .selectExpr(
            "number",
            "depth",
            "xxhash64(board, plain) AS key",
            "length(plain) AS weight",
        )
    )


def _with_latest_before(rows: DataFrame, offered: Column) -> DataFrame:
    """Add ``latest``: the maximum of ``offered`` over rows with the same ``key`` and a lower ``number``.

    A hot key can appear in every message, so the running maximum is computed within blocks of messages and then
    combined with the aggregated maximum of the preceding blocks.
    """
    rows = rows.withColumns(
        {"block": expr(f"number div {_BLOCK_MESSAGES}"), "offered": offered}
    )
    preceding_blocks = (
        Window.partitionBy("key")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("key", "block")
        .orderBy("number")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_block_max = (
        rows.groupBy("key", "block")
        .agg(F.max("offered").alias("offered"))
        .select(
            "key", "block", F.max("offered").over(preceding_blocks).alias("carried")
        )
        .filter("carried IS NOT NULL")
    )
    joined = rows.withColumn("nearby", F.max("offered").over(preceding_rows)).join(
        prior_block_max, ["key", "block"], "left"
    )
    return joined.withColumn("latest", greatest("nearby", "carried")).drop(
        "block", "offered", "nearby", "carried"
    )


def _trace_quotes(passages: DataFrame, sources: DataFrame) -> DataFrame:
    """Return quoted passages that have an earlier source, keeping only the shallowest such depth per message.

    A source is a message that contains the passage unquoted, and ``latest`` is the most recent earlier one. ``tail``
    is a hash of the set made up of this passage and the quote's more frequent passages. ``bound`` is an upper bound
    on ``(score, candidate)`` for any message that contains none of the quote's rarer passages.
    """
    traced = _with_latest_before(passages, expr("if(depth = 0, number, NULL)"))
    source_counts = materialize(
        sources.groupBy("key").agg(count("*").alias("holders")).filter("holders > 1")
    )
    quote_window = Window.partitionBy("number")
    tail_window = quote_window.orderBy(desc("holders"), "weight", "key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    bound = struct(
        F.sum("weight").over(tail_window).alias("score"),
        F.min("latest").over(tail_window).alias("candidate"),
    )
    return (
        Lookup(source_counts, "key")
        .attach(traced.filter("depth > 0 AND latest IS NOT NULL"), "left", "number")
        .withColumns(
            {
                "holders": ifnull("holders", lit(1)),
                "shallowest": F.min("depth").over(quote_window),
            }
        )
        .filter("depth = shallowest")
        .withColumns({"tail": bit_xor("key").over(tail_window), "bound": bound})
        .drop("depth", "shallowest")
    )


def _matches(candidates: DataFrame, quoted: DataFrame, sources: DataFrame) -> DataFrame:
    """Score ``(number, candidate)`` pairs, returning ``(number, tail, match)`` per quoted passage in the candidate.

    ``match`` is ``(score, candidate)``, where the score is the total weight of the tail's passages in the candidate.
    """
    score_window = Window.partitionBy("number", "candidate").orderBy("reach")
    match = struct(F.sum("weight").over(score_window).alias("score"), "candidate")
    probes = candidates.join(
        quoted.selectExpr("number", "key", "weight", "tail", "bound.score AS reach"),
        "number",
    )
    return probes.join(sources, ["key", "candidate"], "left_semi").select(
        "number", "tail", match.alias("match")
    )


def _find_candidate_parents(quoted: DataFrame) -> DataFrame:
    """Return ``(number, candidate)`` for the latest source of a quote's rarest passage and of most of its weight."""
    votes = quoted.groupBy("number", "latest").agg(
        F.sum("weight").alias("weight"), F.max("bound.score").alias("reach")
    )
    candidates = expr(
        "array(max_by(latest, reach), max_by(latest, struct(weight, latest))) AS likely"
    )
    return (
        votes.groupBy("number")
        .agg(candidates)
        .selectExpr("number", "explode(array_distinct(likely)) AS candidate")
    )


def _find_best_matches(
    unresolved: DataFrame, quoted: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return ``(number, match)`` with the earlier source that best matches each ``unresolved`` passage's tail.

    Quotes with the same tail share one search, which avoids joining every copy of boilerplate to all of its sources.
    """
    searches = unresolved.groupBy("tail", "key", "holders").agg(
        F.max("number").alias("number")
    )
    hot_keys = find_hot_keys(
        searches.groupBy("key").agg(F.sum("holders").alias("count")), ["key"]
    )
    matched_sources = salted_join(
        sources,
        searches.select("key", "number"),
        ["key"],
        "inner",
        "candidate",
        hot_keys,
    )
    candidates = (
        matched_sources.filter("candidate < number")
        .select("number", "candidate")
        .distinct()
    )
    scored = _matches(candidates, quoted, sources).selectExpr(
        "tail AS key", "match.candidate AS number", "match"
    )
    combined = materialize(
        scored.unionByName(
            unresolved.selectExpr("tail AS key", "number"), allowMissingColumns=True
        )
    )
    return (
        _with_latest_before(combined, col("match"))
        .filter("match IS NULL")
        .selectExpr("number", "latest AS match")
    )


def _resolve_quote_parents(messages: DataFrame) -> DataFrame:
    """Return ``(number, parent)``, choosing the earlier message that best matches the shallowest traceable quote.

    Ties go to the latest message. Likely parents are scored first, followed by every source of each passage whose
    upper bound exceeds the best match so far. No other message can rank higher, so this equals an exhaustive search.
    """
    passages = materialize(_extract_passages(messages))
    sources = passages.filter("depth = 0").selectExpr("key", "number AS candidate")
    quoted = materialize(_trace_quotes(passages, sources))
    best_match = F.max("match").alias("match")
    matches = materialize(
        _matches(_find_candidate_parents(quoted), quoted, sources)
        .groupBy("number")
        .agg(best_match)
    )
    unresolved = (
        quoted.join(matches, "number")
        .filter("bound > match")
        .select("number", "key", "holders", "tail")
    )
    matches = matches.unionByName(
        _find_best_matches(materialize(unresolved), quoted, sources)
    )
    return (
        matches.groupBy("number")
        .agg(best_match)
        .selectExpr("number", "match.candidate AS parent")
    )


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build an Euler tour of each reply tree.

    Step ``2n`` enters message ``n``, step ``2n + 1`` exits it, and ``back`` points to the previous step.
    """
    children = replies.filter("parent IS NOT NULL").withColumnRenamed("parent", "key")
    prev_siblings = _with_latest_before(children, col("number")).selectExpr(
        "number", "latest AS elder"
    )
    last_children = (
        children.groupBy("key").agg(F.max("number")).toDF("number", "youngest")
    )
    enter_sql = "2 * number, coalesce(2 * elder + 1, 2 * parent), 1L, 1L"
    exit_sql = "2 * number + 1, coalesce(2 * youngest + 1, 2 * number), 0L, -1L"
    nodes = replies.join(prev_siblings, "number", "left").join(
        last_children, "number", "left"
    )
    return nodes.selectExpr(
        f"stack(2, {enter_sql}, {exit_sql}) AS (step, back, entered, level)",
        "number AS root",
    )


def _jump_pointers(active: DataFrame, finished: DataFrame) -> DataFrame:
    """Run one round of pointer jumping: each active step takes its predecessor's pointer and adds its sums.

    This uses an aggregation instead of a self-join. Checkpoints retain the planner's inferred constraints, so
    repeatedly self-joining one doubles the planning cost in every round.
    """
    pointers = active.selectExpr("back AS meeting", "step", "entered", "level")
    targets = active.unionByName(finished).withColumnRenamed("step", "meeting")
    agg_exprs = [F.max(name).alias(name) for name in ("step", "back", "root")]
    agg_exprs += [F.sum(name).alias(name) for name in ("entered", "level")]
    merged = (
        pointers.unionByName(targets, allowMissingColumns=True)
        .groupBy("meeting")
        .agg(*agg_exprs)
    )
    return merged.filter("step IS NOT NULL").drop("meeting")


def _compute_reply_order(replies: DataFrame) -> DataFrame:
    """Compute the depth-first order of a ``(number, parent)`` forest as ``(number, root, position, depth)``.

    The Euler tour is ranked by pointer jumping (Wyllie, 1979), so the number of rounds is logarithmic in the size of
    the largest thread. No two steps share a predecessor, so there is no key skew regardless of tree shape.
    """
    num_tasks = ceil(2 * replies.count() / _STEPS_PER_TASK) or 1
    steps = materialize(
        _build_euler_tour(replies.coalesce(num_tasks)).coalesce(num_tasks)
    )
    active = steps.filter("back IS NOT NULL")
    finished = steps.filter("back IS NULL")
    while num_tasks := ceil(active.count() / _STEPS_PER_TASK):
        steps = materialize(_jump_pointers(active, finished).coalesce(num_tasks))
        active = steps.filter("back IS NOT NULL")
        finished = finished.unionByName(steps.filter("back IS NULL"))
    enter_steps = finished.filter("step % 2 = 0")
    return enter_steps.selectExpr(
        "step div 2 AS number", "root", "entered - 1 AS position", "level - 1 AS depth"
    )


def thread_messages(messages: DataFrame, follow_previous: bool = False) -> DataFrame:
    """Return ``(board, thread, position, depth, message_id, reply_to, role, text)`` for each message.

    ``text`` contains only the unquoted lines. ``reply_to`` is the id of the earlier message that contains most of the
    quoted text, with ties going to the latest. A message with no traceable quote starts a thread or, with
    ``follow_previous``, replies to the previous message, as in a chat. ``thread`` is a non-consecutive thread number.
    ``position`` is the zero-based depth-first order: a reply follows its parent and its earlier siblings' subtrees.

    Null text is treated as empty, null boards form one separate board, and a null ``sent`` sorts first. Ties in
    ``sent`` are broken by id and role. Duplicate rows are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    # Sorting collects a sample of the sort keys in one place, so sort on the text's hash instead of the full text.
    sort_keys = ["board", "sent", "message_id", "role", "digest"]
    keyed = messages.withColumn("digest", xxhash64("text")).select(*sort_keys, "text")
    numbered = with_row_numbers(
        keyed.repartitionByRange(*sort_keys).distinct(), sort_keys, "number", start=0
    )
    parsed = numbered.withColumn("lines", evaluate_once(parse_quotes(col("text"))))

    replies = numbered.select("number", "board").join(
        _resolve_quote_parents(parsed), "number", "left"
    )
    if follow_previous:
        previous = numbered.selectExpr(
            "number + 1 AS number", "struct(board) AS before"
        )
        fallback = expr("if(before = struct(board), number - 1, NULL)")
        replies = replies.join(previous, "number", "left").withColumn(
            "parent", coalesce("parent", fallback)
        )
    parent_ids = numbered.selectExpr("number AS parent", "message_id AS reply_to")
    replies = materialize(replies.select("number", "parent"))
    children = replies.filter("parent IS NOT NULL")
    hot_parents = find_hot_keys(children.groupBy("parent").count(), ["parent"])
    reply_to_ids = salted_join(
        children, parent_ids, ["parent"], "inner", "number", hot_parents
    ).select("number", "reply_to")

    unquoted_text = expr(r"array_join(filter(lines, l -> l.depth = 0).text, '\n')")
    text = btrim(regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), lit("\n"))
    return (
        parsed.select("number", "board", "message_id", "role", text.alias("text"))
        .join(_compute_reply_order(replies), "number")
        .join(reply_to_ids, "number", "left")
        .selectExpr(
            "board",
            "root AS thread",
            "position",
            "depth",
            "message_id",
            "reply_to",
            "role",
            "text",
        )
    )


def conversations(
    threaded: DataFrame, template: str = CHAT_TEMPLATE, part_turns: int = 256
) -> DataFrame:
    """Return ``(board, thread, part, messages, text)`` with each thread in reply order, rendered with ``template``.

    Threads longer than ``part_turns`` messages are split into multiple parts to bound the row size.
    A null role is rendered as ``user``. Messages with blank text are kept in ``messages`` but omitted from ``text``.
    """
    turns = sort_array(
        collect_list(
            struct("position", "depth", "message_id", "reply_to", "role", "text")
        )
    )
    non_blank = F.filter("messages", lambda turn: turn["text"].rlike(r"\S"))
    default_role = lit("user")
    rendered = transform(
        non_blank,
        lambda turn: format_string(
            template, ifnull(turn["role"], default_role), turn["text"]
        ),
    )
    parts = threaded.groupBy(
        "board", "thread", expr(f"position div {part_turns}").alias("part")
    )
    return parts.agg(turns.alias("messages")).withColumn(
        "text", array_join(rendered, "")
    )
