"""Format conversations as training windows that fit a token budget.

Prefix sums of token counts map each conversation onto a fixed-width grid, and turns that end in the same cell form a
window. Windows are independent of each other, so even a very long conversation is formatted in parallel. Every window
starts with the system turn and repeats some history, and the loss mask covers only the first occurrence of each
assistant turn. Only built-in Spark SQL functions are used.

A typical conversation is shuffled once, then summed and formatted within its partition. Only conversations with very
many turns are split across tasks, which takes extra shuffles but produces the same windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first

from bidyard.functions.formulas import with_expressions, literal, aliased_columns
from bidyard.llm import chat_template
from bidyard.llm.corpus import TEXT
from bidyard.llm.storage import keep, with_row_id
from bidyard.operators.joins import Lookup, join_lookups
from bidyard.operators.ranking import running_sum, with_running_total

MAX_WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
# Fallback when there are no tokenizer counts: one token per four letters of a word and per other visible character.
ESTIMATED_TOKENS = f"regexp_count(text, {literal(r'\p{L}{1,4}|\S')})"
# Token overhead of a turn's role and delimiters.
TURN_MARKER_TOKENS = 4
# Conversations with more turns than this are split across tasks.
TURNS_PER_TASK = 1024
_TURN_ORDER = ("position", "role", "text", "tokens")
_SYSTEM_TURN = "IF(role = 'system', struct(role, text, tokens), NULL)"


def format_conversations(
    turns: DataFrame,
    budget: int = MAX_WINDOW_TOKENS,
    history: int = HISTORY_TOKENS,
    tokens: str = ESTIMATED_TOKENS,
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """Build windows of at most ``budget`` tokens from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``tokens`` is a SQL expression for a row's token count, such as a column populated by a tokenizer. Whole turns
    totalling at most ``history`` tokens are repeated before a window's new turns. Returns ``conv_id``,
    ``token_offset`` (which orders a conversation's windows), ``text``, ``loss_spans``, ``n_tokens``,
    ``repeated_turns`` (the number of leading turns seen in an earlier window), ``over_budget`` and ``is_whole`` (the
    conversation fits in this one window). ``turns_per_task`` affects performance only, not the result.

    Turns are never split: one that does not fit alongside the system turn gets a window flagged ``over_budget``. A
    system turn is retained across windows only if it opens its conversation. A null text or role is treated as empty.
    Rows with a null turn number sort last, ties are broken by role and text, and duplicate rows count as separate
    turns. Rows with a null ``conv_id`` form one conversation. Empty input returns no rows.
    """
    if budget < 1 or history < 0:
        raise ValueError(
            "The budget must be positive and the history must not be negative."
        )
    subsets = _with_prefix_sums(turns, tokens, turns_per_task)
    assigned = (
        _assign_turns_to_windows(_offset_from_system_turn(subset), budget, history)
        for subset in subsets
    )
    # Aggregate each subset first, because a union loses the partitioning that co-locates a short conversation's turns.
    windows = reduce(DataFrame.unionByName, map(_aggregate_windows, assigned))
    system_turn = "struct(-1L AS start, system.tokens, system.role, system.text, token_offset = 0 AS is_new)"
    fitting_turns = "filter(offered, turn -> turn.is_new OR turn.start >= earliest)"
    with_turns = with_expressions(
        windows,
        turns=f"IF(system IS NULL, array(), array({system_turn})) || {fitting_turns}",
    )
    masked = "transform(turns, one -> struct(one.role, one.text, one.is_new AND one.role = 'assistant' AS is_target))"
    rendered = with_expressions(
        with_turns,
        formatted=chat_template.render(masked),
        n_tokens="aggregate(turns.tokens, 0L, (total, more) -> total + more)",
        repeated_turns="size(filter(turns, turn -> NOT turn.is_new))",
    )
    flags = [*aliased_columns(over_budget=f"n_tokens > {budget}"), "is_whole"]
    return rendered.select(
        "conv_id", "token_offset", "formatted.*", "n_tokens", "repeated_turns", *flags
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and compute per-conversation digests of the model's input and training targets.

    ``turns_sha256`` covers the role, a newline, the text and a newline for each of the ``n_turns``. ``loss_chars``
    and ``loss_sha256`` cover all text under the loss mask. Each digest is computed over a whole conversation in order,
    so unlike formatting, this requires each conversation to fit in one row. Single-window conversations are hashed
    before any shuffle.
    """
    new_turns = f"filter({chat_template.parse('text')}, (turn, place) -> place >= repeated_turns)"
    parsed = with_expressions(
        windows,
        turns=new_turns,
        loss=chat_template.extract_loss_text("text", "loss_spans"),
    )
    transcript = "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '')"
    aggregates = aliased_columns(
        n_turns="sum(size(turns))",
        whole=f"any_value(IF(is_whole, {_digests('transcript', 'loss')}, NULL))",
        parts="sort_array(collect_list(IF(is_whole, NULL, struct(token_offset, transcript, loss))))",
        formatted_chars="sum(length(text))",
        n_windows="count(*)",
    )
    conversations = (
        with_expressions(parsed, transcript=transcript)
        .groupBy("conv_id")
        .agg(*aggregates)
    )
    multi_window_digests = _digests(
        "array_join(parts.transcript, '')", "array_join(parts.loss, '')"
    )
    with_digests = with_expressions(
        conversations, digests=f"coalesce(whole, {multi_window_digests})"
    )
    return with_digests.select(
        "conv_id", "n_turns", "digests.*", "formatted_chars", "n_windows"
    )


def _digests(transcript: str, loss_text: str) -> str:
    loss_fields = f"bigint(length({loss_text})) AS loss_chars, sha2({loss_text}, 256) AS loss_sha256"
    return f"struct(sha2({transcript}, 256) AS turns_sha256, {loss_fields})"


def _with_prefix_sums(
    turns: DataFrame, tokens: str, turns_per_task: int
) -> list[DataFrame]:
    """Return one DataFrame of turns for short conversations and, if there are any, another for long ones.

    Each turn gets the inclusive running token count ``so_far``, plus its conversation's ``total`` and opening
    ``system`` turn.
    """
    columns = aliased_columns(
        conversation="struct(conv_id)",
        position=f"coalesce(bigint(turn), {2**63 - 1}L)",
        role="coalesce(role, '')",
        text=TEXT,
        tokens=f"{TURN_MARKER_TOKENS} + greatest(bigint({tokens}), 0)",
    )
    normalised = turns.select("conv_id", *columns)
    length_flags = normalised.groupBy("conversation").agg(
        *aliased_columns(is_long=f"count(*) > {turns_per_task}")
    )
    long_lookup = Lookup.store(length_flags.filter("is_long"), ["conversation"])
    flagged = join_lookups(normalised, long_lookup, row_id="position, text")
    short_sums = _prefix_sums_single_task(flagged.filter("is_long IS NULL"))
    return (
        [short_sums, _prefix_sums_sliced(flagged.filter("is_long"))]
        if long_lookup.size_bytes
        else [short_sums]
    )


def _prefix_sums_single_task(turns: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    unbounded_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "so_far": running_sum("tokens", ["conv_id"], _TURN_ORDER),
        "total": F.sum("tokens").over(unbounded_spec),
        "system": first(expr(_SYSTEM_TURN)).over(unbounded_spec),
    }
    # Repartition explicitly: the window function's own shuffle would include each system turn's text twice.
    return (
        turns.select("conv_id", *_TURN_ORDER)
        .repartition("conv_id")
        .withColumns(columns)
    )


def _prefix_sums_sliced(turns: DataFrame) -> DataFrame:
    """Compute prefix sums for long conversations by slicing them across tasks.

    Slices are row ranges rather than turn number ranges, so they stay small even when many turns share a number.
    """
    stored = keep(with_row_id(turns, "row_no"))
    totals = aliased_columns(
        total="sum(tokens)",
        system=f"min(struct(position, role, {_SYSTEM_TURN} AS turn)).turn",
    )
    conversations = Lookup.store(
        stored.groupBy("conversation").agg(*totals), ["conversation"]
    )
    prefix_sums = with_running_total(
        stored, "so_far", "tokens", [*_TURN_ORDER, "row_no"], ["conv_id"]
    )
    return join_lookups(prefix_sums, conversations, row_id="row_no", keyed_like=stored)


def _offset_from_system_turn(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``start`` and ``end``, and the ``total``, relative to the end of the ``system`` turn."""
    end, total = (
        f"{column} - coalesce(system.tokens, 0)" for column in ("so_far", "total")
    )
    return with_expressions(
        turns, start=f"{end} - tokens", end=end, total=total
    ).filter("end > 0 OR total = 0")


def _assign_turns_to_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Assign each turn to its own ``window`` and replicate it to later windows that may use it as history.

    A cell is narrower than the window's capacity (``room``), so the first turn may start before the cell does. Cell
    ``n`` maps to window ``2n``. A turn that starts too early to fit there is placed alone in the odd-numbered window
    after the cell where it starts.
    """
    with_capacity = with_expressions(
        turns, room=f"IF(system.tokens < {budget}, {budget} - system.tokens, {budget})"
    )
    with_lookback = with_expressions(
        with_capacity, look_back=f"IF(total <= room, 0, least({history}, room DIV 2))"
    )
    with_cell_width = with_expressions(with_lookback, cell="room - look_back")
    end_cell = "((end - 1) DIV cell)"
    assigned = with_expressions(
        with_cell_width,
        own=f"IF(start >= {end_cell} * cell - look_back, 2 * {end_cell}, 2 * (start DIV cell) + 1)",
    )
    history_limit = "greatest(2 * ((start + 2 * look_back) DIV cell), 2 * ((start + look_back) DIV cell) + 1)"
    last_window = f"IF(tokens <= look_back, least({history_limit}, 2 * ((total - 1) DIV cell)), own)"
    return with_expressions(
        with_expressions(
            assigned, window=f"explode(sequence(own, greatest(own, {last_window})))"
        ),
        is_new="window = own",
    )


def _aggregate_windows(dealt: DataFrame) -> DataFrame:
    """Collect each window's candidate turns (``offered``) and compute the ``earliest`` start that still fits.

    Windows with no new turn are dropped.
    """
    aggregates = aliased_columns(
        offered="sort_array(collect_list(IF(end > 0, struct(start, tokens, role, text, is_new), NULL)))",
        token_offset="min(IF(is_new, greatest(start, 0), NULL))",
        earliest="greatest(min(IF(is_new, start - look_back, NULL)), max(IF(is_new, end - room, NULL)))",
        system="any_value(system)",
        is_whole="every(total <= room)",
    )
    return (
        dealt.groupBy("conv_id", "window")
        .agg(*aggregates)
        .filter("token_offset IS NOT NULL")
    )
