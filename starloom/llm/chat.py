"""Format conversations as training windows within a token budget, with a loss mask.

A turn is rendered as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. Prefix
sums of token counts divide each conversation into fixed-size cells, and the turns that start in one
cell form a window. Windows are independent of each other, so even a single conversation can be
distributed across many tasks. Uses only built-in Spark functions.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import text_or_empty
from starloom.operators.joins import semi_join, anti_join
from starloom.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    sum_before,
)
from starloom.sources.scratch import materialize_counted

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Two markers and two newlines per turn.
_TEMPLATE_TOKENS = 4
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


def escape(text: Column) -> Column:
    """Escape turn markers by adding a backslash after each `<` that precedes `|` or a backslash."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def estimate_tokens(text: Column) -> Column:
    """Count up to four letters, up to three digits or any other non-space character as a token."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|[^ ]"))


def format_windows(
    conversations: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    turns_per_task: int = 10_000,
) -> DataFrame:
    """Format rows of conv_id, turn, role and text as windows of at most `budget` tokens.

    Every turn is new in exactly one window. Before its new turns, a window repeats the system turn,
    if the conversation starts with one, and the latest turns that fit in `history` tokens. Returns
    conv_id, first_turn (zero-based index of the first new turn), text, n_tokens, n_repeated (number
    of repeated turns), over_budget and loss_spans. Loss spans give the start and exclusive end, in
    code points, of each new assistant text; repeated turns are excluded from the loss.

    Turns are never truncated: one that doesn't fit with the system turn gets its own window,
    flagged `over_budget`. Null roles and texts are treated as empty, null turn numbers sort last,
    and ties are broken by role and text. Duplicate rows are separate turns, and rows with a null
    conv_id form one conversation. Prefix sums for conversations longer than `turns_per_task` turns
    are computed in blocks, which doesn't affect the result.
    """
    if budget < 1 or history < 0:
        raise ValueError(
            "The budget must be positive, and the history can't be negative"
        )
    turns = _measure_turns(conversations, count_tokens)
    system = F.when(F.col("role") == "system", F.struct("text", "tokens", "chars"))
    turn_struct = F.struct("unnumbered", "turn", "role", system.alias("system"))
    running_aggs = {
        "position": sum_before(F.lit(1)),
        "before": sum_before(F.col("tokens")),
        "offset": sum_before(F.col("chars")),
        "opening": RunningAggregate(turn_struct, F.min, F.least),
    }

    def build_windows(df: DataFrame) -> DataFrame:
        with_system = df.withColumn("system", F.least("opening", turn_struct)["system"])
        return _render_windows(
            _assign_window_turns(_group_turns_into_cells(with_system, budget, history)),
            budget,
        )

    turn_counts = turns.groupBy("conv_id").count()
    long_convs, n_long = materialize_counted(
        turn_counts.filter(F.col("count") > turns_per_task)
    )
    short_conv_turns = anti_join(turns, long_convs, ["conv_id"], match_nulls=True)
    agg_cols = {
        name: agg.over(agg.value, ["conv_id"], _TURN_ORDER)
        for name, agg in running_aggs.items()
    }
    result = build_windows(
        short_conv_turns.withColumns(agg_cols).fillna(
            0, ["position", "before", "offset"]
        )
    )
    if n_long:
        long_conv_turns = semi_join(turns, long_convs, ["conv_id"], match_nulls=True)
        result = result.unionByName(
            build_windows(
                with_running_aggregates(
                    long_conv_turns, ["conv_id"], _TURN_ORDER, **running_aggs
                )
            )
        )
    return result


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of turns with their original role and text."""

    def parse(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = F.replace(parts[0], F.lit("<\\n"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of a window's loss spans, concatenated in order."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substr(text, span.start + 1, span.end - span.start))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def compute_round_trip_digests(windows: DataFrame) -> DataFrame:
    """Compute digests of each conversation's windows for validation against the source.

    Returns n_turns, turns_sha256 (over each new turn's role and text, each followed by a newline),
    loss_chars, loss_sha256 and formatted_chars, all derived from the text and mask alone. SHA-256
    can't be partially aggregated, so here, unlike in formatting, a conversation must fit in one row.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )
    serialized = F.transform(
        new_turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = extract_loss_text(F.col("text"), F.col("loss_spans"))
    part = F.struct("first_turn", serialized.alias("said"), loss_text.alias("loss"))
    conversations = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(flatten(parts.said))) AS n_turns",
        "sha2(concat_ws('', flatten(parts.said)), 256) AS turns_sha256",
        "bigint(length(concat_ws('', parts.loss))) AS loss_chars",
        "sha2(concat_ws('', parts.loss), 256) AS loss_sha256",
        "formatted_chars",
    )


def _turn_header(role: Column) -> Column:
    """Render the header line of a turn."""
    escaped_role = F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))
    return F.concat(F.lit(TURN_START), escaped_role, F.lit("\n"))


def _render_turn(role: Column, text: Column) -> Column:
    return F.concat(_turn_header(role), escape(text), F.lit(TURN_END))


def _measure_turns(
    conversations: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return each turn with its rendered length in tokens and characters."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    n_tokens = (
        count_tokens(escape(role)) + count_tokens(escape(text)) + _TEMPLATE_TOKENS
    )
    return conversations.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        n_tokens.cast("long").alias("tokens"),
        F.length(_render_turn(role, text)).alias("chars"),
    )


def _group_turns_into_cells(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Collect the turns that start in each cell, along with the cell's candidate history turns.

    Token offsets are relative to the end of the system turn; `room` is the budget left after it.
    """
    system_tokens = F.zeroifnull(F.col("system.tokens"))
    remaining_budget = F.greatest(budget - system_tokens, F.lit(1))
    derived_cols = {
        "room": remaining_budget,
        "history": F.least(F.lit(history), F.floor(remaining_budget / 2)),
        "start": F.col("before") - system_tokens,
        "rendered": _render_turn(F.col("role"), F.col("text")),
        "head_chars": F.length(_turn_header(F.col("role"))),
    }
    cell_index = "greatest({} - history, 0) DIV (room - history)".format
    cells_expr = (
        f"explode(sequence({cell_index('start')}, {cell_index('start + history')}))"
    )
    turn_expr = f"""struct(position, start, start + tokens AS end, cell = {cell_index("start")} AS own,
        role = 'assistant' AS target, offset, head_chars, chars, rendered)"""
    exploded = turns.withColumns(derived_cols).withColumn("cell", F.expr(cells_expr))
    return exploded.groupBy("conv_id", "cell", "room", "history").agg(
        F.expr(f"sort_array(collect_list({turn_expr})) AS turns"),
        F.first("system").alias("system"),
    )


def _assign_window_turns(cells: DataFrame) -> DataFrame:
    """Assign `new` and `recalled` turns to windows. An overflowing last turn gets its own window."""
    cells = cells.withColumn("own", F.expr("filter(turns, t -> t.own)")).filter(
        "size(own) > 0"
    )
    last_turn = "element_at(own, -1)"
    overflows = f"{last_turn}.start > greatest(own[0].start, 0)"
    overflows += f" AND {last_turn}.end - greatest(own[0].start, 0) > room"
    split_expr = f"array(slice(own, 1, size(own) - 1), array({last_turn}))"
    windows = cells.withColumn(
        "new", F.expr(f"explode(if({overflows}, {split_expr}, array(own)))")
    )
    history_start = (
        "greatest(new[0].start - history, element_at(new, -1).end - room, 0)"
    )
    history_turns = (
        f"filter(turns, t -> t.start >= {history_start} AND t.start < new[0].start)"
    )
    return windows.withColumn("recalled", F.expr(history_turns))


def _render_windows(window_turns: DataFrame, budget: int) -> DataFrame:
    """Build the text, token count and loss mask of each window."""
    parts = window_turns.selectExpr(
        "conv_id",
        "new",
        "concat(recalled, new) AS shown",
        "if(new[0].position > 0, system, NULL) AS lead",
    )
    parts = parts.withColumn(
        "shift", F.expr("zeroifnull(lead.chars) - shown[0].offset")
    )
    parts = parts.withColumn(
        "preamble", _render_turn(F.lit("system"), F.col("lead.text"))
    )
    span_expr = f"""struct(t.offset + shift + t.head_chars AS start,
        t.offset + shift + t.chars - {len(TURN_END)} AS end)"""
    windows = parts.selectExpr(
        "conv_id",
        "new[0].position AS first_turn",
        "concat_ws('', preamble, shown.rendered) AS text",
        "zeroifnull(lead.tokens) + element_at(shown, -1).end - shown[0].start AS n_tokens",
        "int(lead IS NOT NULL) + size(shown) - size(new) AS n_repeated",
        f"transform(filter(new, t -> t.target), t -> {span_expr}) AS loss_spans",
    )
    return windows.withColumn("over_budget", F.col("n_tokens") > budget)
