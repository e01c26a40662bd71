r"""Format conversations as training windows within a token budget, entirely in Spark SQL.

A turn is serialized as `<turn>role<says>text</turn>` plus a line feed. If a role or text contains one of the three
markers, or something that looks like an escaped marker, a backslash is inserted after its `<`. Nothing else changes,
and a single unescape pass restores the original.

A window consists of the system turn, limited history, and as many new turns as fit. Prefix sums of the per-turn token
counts give the size of any span. Every turn is new in exactly one window, and the loss mask covers an assistant's text
only in that window.

Turn numbers are used only for ordering. To avoid loading a whole long conversation into one task, prefix sums are
computed over sorted ranges, and packing is done per *section*: the turns that start within one large token range.
The last window of a section may therefore be underfilled. The following window still gets its history.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.llm.columns import text_or_empty
from hearthbook.llm.joins import salted_join, checkpoint_and_free_shuffles
from hearthbook.llm.spans import SPANS_SCHEMA, span
from hearthbook.operators.keyed import bloom_prefilter
from hearthbook.operators.ranking import with_cumulative_sums

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"
MARKER_NAMES = "(/?turn>|says>)"
_IS_SYSTEM_TURN = "upto = tokens AND role = 'system'"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<(\\*){MARKER_NAMES}", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(\\*){MARKER_NAMES}", "<$1$2")


@dataclass(frozen=True)
class TokenBudget:
    """Token limit per window, and limits on how many turns and tokens may be repeated as history.

    A turn costs `count_tokens` of its role and text, plus `marker_tokens`. The defaults count UTF-8 bytes, plus one for
    a leading space. This is an upper bound for any byte-level or byte-fallback tokenizer, so the budget holds for all
    of them. To pack windows more tightly for a specific tokenizer, pass a column function that counts its tokens.
    """

    tokens: int = 4096
    history_turns: int = 2
    history_tokens: int = 2048
    section_tokens: int = 2**18
    count_tokens: Callable[[Column], Column] = F.octet_length
    marker_tokens: int = len(OPEN + SAYS + CLOSE) + 1

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.marker_tokens) < 1
            or min(self.history_turns, self.history_tokens) < 0
        ):
            raise ConfigError(
                "a window and a turn's markers have at least one token, and no history is negative"
            )
        if self.section_tokens <= self.history_tokens:
            raise ConfigError("a section must have more tokens than the history")


def format_conversations(
    turns: DataFrame, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Pack turns (`conv_id`, `turn`, `role`, `text`) into windows, sequenced by `conv_id`, `section` and `window`.

    Each window has `text` and `n_tokens`; `n_repeated`, the number of leading turns repeated from earlier windows; and
    `loss_spans`, the end-exclusive code point ranges of its new assistant texts. If a conversation's first turn has the
    `system` role, it is included in all of that conversation's windows. Turns are never truncated: an oversized turn
    gets its own window, flagged as `over_budget`.

    Null roles and texts are treated as empty strings. Gaps in turn numbers are ignored, null turn numbers sort last,
    and ties are broken by role and text. Duplicate rows are separate turns. Rows with a null `conv_id` form a single
    conversation. Empty input produces no windows, and other columns are ignored.
    """
    sections = _split_into_sections(turns, budget).withColumn(
        "system", F.when(F.col("has_system"), F.col("turns")[0])
    )
    capacity = budget.tokens - F.coalesce(F.col("system.tokens"), F.lit(0))
    windows = sections.withColumn("room", capacity).select(
        "*", F.posexplode(_window_spans(budget)).alias("window", "span")
    )
    return _render_windows(windows).withColumn(
        "over_budget", F.col("n_tokens") > budget.tokens
    )


def _split_into_sections(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per section with its ordered `turns`, starting with the system turn if `has_system` is true.

    The first `n_borrowed` turns come from earlier sections. Single-section conversations are shuffled only once.
    """
    role = escape(text_or_empty("role"))
    text = escape(text_or_empty())
    tokens = (
        budget.count_tokens(F.col("role"))
        + budget.count_tokens(F.col("text"))
        + budget.marker_tokens
    )
    escaped = turns.select(
        "conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text")
    )
    sized_turns = escaped.withColumn("tokens", tokens.cast("long"))
    conv_sizes = sized_turns.groupBy("conv_id").agg(F.sum("tokens").alias("tokens"))
    long_convs = checkpoint_and_free_shuffles(
        conv_sizes.filter(F.col("tokens") > budget.section_tokens)
    )
    multi_section, single_section = (
        bloom_prefilter(sized_turns, long_convs, ["conv_id"], invert)
        for invert in (False, True)
    )
    assigned = _assign_turns_to_sections(multi_section, budget).union(
        single_section.selectExpr("*", "0L AS section", "'own' AS use")
    )

    running_frame = (
        Window.partitionBy("conv_id", "section")
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = assigned.withColumn("upto", F.sum("tokens").over(running_frame))
    sections = cumulative.groupBy("conv_id", "section").agg(
        F.sort_array(F.collect_list(F.struct("upto", "tokens", "role", "text"))).alias(
            "turns"
        ),
        F.expr("int(count_if(use != 'own')) AS n_borrowed"),
        F.expr(
            f"any(use = 'system' OR (section = 0 AND {_IS_SYSTEM_TURN})) AS has_system"
        ),
    )
    return sections.filter("size(turns) > n_borrowed")


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _assign_turns_to_sections(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Replicate each turn to every `section` that needs it, with `use` set to 'own', 'history' or 'system'."""
    with_row_ids = turns.withColumn("copy", F.monotonically_increasing_id())
    cumulative = checkpoint_and_free_shuffles(
        with_cumulative_sums(
            with_row_ids, ["tokens"], [*_turn_order(), "copy"], ["conv_id"]
        )
    )
    cumulative = cumulative.withColumnRenamed("tokens_so_far", "upto")
    own_section, history_section = (
        f"(upto - tokens + {offset}) DIV {budget.section_tokens}"
        for offset in (0, budget.history_tokens)
    )
    own_turns = cumulative.selectExpr(
        *turns.columns, f"{own_section} AS section", "'own' AS use"
    )
    boundary_turns = cumulative.filter(
        f"{history_section} > {own_section} AND NOT ({_IS_SYSTEM_TURN})"
    )
    history_turns = boundary_turns.selectExpr(
        *turns.columns, history_section, "'history'"
    )
    later_sections = (
        own_turns.filter("section > 0").select("conv_id", "section").distinct()
    )
    system_turns = salted_join(
        later_sections,
        cumulative.filter(_IS_SYSTEM_TURN),
        "conv_id",
        ["section"],
        "inner",
    )
    return own_turns.union(history_turns).union(
        system_turns.selectExpr(*turns.columns, "section", "'system'")
    )


def _tokens(first: Column, last: Column) -> Column:
    """Return the token count of a section's turns from index `first` to `last`, inclusive."""
    turns = F.col("turns")
    return turns[last]["upto"] - turns[first]["upto"] + turns[first]["tokens"]


def _window_spans(budget: TokenBudget) -> Column:
    """Compute each window's turn indices: history in [`since`, `start`) and new turns in [`start`, `end`).

    A window ends before the turn that would exceed its capacity (`room`). The next window includes as much history as
    fits alongside that turn.
    """

    def open_window(start: Column, min_index: Column) -> Column:
        def history_fits(since: Column) -> Column:
            within_limit = _tokens(since, start - 1) <= budget.history_tokens
            return F.when(
                since < start, within_limit & (_tokens(since, start) <= F.col("room"))
            ).otherwise(True)

        candidates = F.sequence(
            F.greatest(start - budget.history_turns, min_index), start
        )
        return F.struct(
            F.array_min(F.filter(candidates, history_fits)).alias("since"),
            start.alias("start"),
        )

    def add_turn(spans: Column, turn: Column) -> Column:
        current = F.element_at(spans, -1)
        overflows = F.when(
            turn > current["start"], _tokens(current["since"], turn) > F.col("room")
        )
        return F.when(
            overflows, F.concat(spans, F.array(open_window(turn, system_offset)))
        ).otherwise(spans)

    def close_windows(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda x, i: x.withField(
                "end", F.coalesce(F.get(spans, i + 1)["start"], n_turns)
            ),
        )

    system_offset = F.col("has_system").cast("int")
    n_turns = F.size("turns")
    first_window = open_window(F.greatest("n_borrowed", system_offset), system_offset)
    return F.aggregate(
        F.sequence(F.lit(0), n_turns - 1),
        F.array(first_window),
        add_turn,
        close_windows,
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    since, start, end = (F.col("span")[name] for name in ("since", "start", "end"))
    repeats_system = F.expr("has_system AND (section > 0 OR window > 0)")
    window_turns = windows.select(
        "conv_id",
        "section",
        "window",
        F.concat(
            F.array_compact(F.array("system")), F.slice("turns", since + 1, end - since)
        ).alias("turns"),
        (start - since + repeats_system.cast("int")).alias("n_repeated"),
    )
    return window_turns.select(
        "conv_id",
        "section",
        "window",
        F.array_join(F.transform("turns", _written), "").alias("text"),
        F.aggregate(
            "turns", F.lit(0).cast("long"), lambda acc, turn: acc + turn["tokens"]
        ).alias("n_tokens"),
        "n_repeated",
        _loss_spans().alias("loss_spans"),
    )


def _written(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(SAYS), turn["text"], F.lit(CLOSE))


def _loss_spans() -> Column:
    """Compute the character spans of the new assistant texts in a rendered window."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + len(OPEN) + F.length(turn["role"]) + len(SAYS)
        end = start + F.length(turn["text"])
        is_target = (turn["role"] == "assistant") & (
            acc["passed"] >= F.col("n_repeated")
        )
        spans = F.when(
            is_target, F.array_append(acc["spans"], span(start, end))
        ).otherwise(acc["spans"])
        return F.struct(
            (end + len(CLOSE)).alias("at"),
            (acc["passed"] + 1).alias("passed"),
            spans.alias("spans"),
        )

    initial = F.struct(
        F.lit(0).alias("at"),
        F.lit(0).alias("passed"),
        F.array().cast(SPANS_SCHEMA).alias("spans"),
    )
    return F.aggregate("turns", initial, accumulate_spans)["spans"]


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add each window's `new_turns` (`role`, `text`) and the `loss_text` its loss mask covers, both unescaped."""

    def parse_turn(block: Column) -> Column:
        role = F.substring_index(block, SAYS, 1)
        text = F.substring_index(block, SAYS, -1)
        return F.struct(
            unescape(F.substr(role, F.lit(len(OPEN) + 1))).alias("role"),
            unescape(text).alias("text"),
        )

    def extract_text(loss_span: Column) -> Column:
        return unescape(
            F.substr(
                "text", loss_span["start"] + 1, loss_span["end"] - loss_span["start"]
            )
        )

    blocks = F.filter(
        F.split("text", CLOSE),
        lambda block, i: (i >= F.col("n_repeated")) & (block != ""),
    )
    columns = {
        "new_turns": F.transform(blocks, parse_turn),
        "loss_text": F.array_join(F.transform("loss_spans", extract_text), ""),
    }
    return windows.withColumns(columns)
