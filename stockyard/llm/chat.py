"""Format conversations as training windows within a token budget, including each assistant turn in the loss once."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import accumulate, chain
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.documents import with_struct_fields
from stockyard.llm.ordering import with_running_totals
from stockyard.llm.tasks import map_groups, map_adjacent_groups, map_values
from stockyard.llm.tokens import Tokenizer
from stockyard.operators.joins import join_lookup
from stockyard.session import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_FOOTER = f"{TURN_END}\n"
# TURN_START and TURN_END are one token each.
_CONTROL_TOKENS_PER_TURN = 2
# Broadcast section assignments (four numbers per turn) for up to this many turns. Above that, use a shuffle join.
_BROADCAST_TURNS = 200_000
_WINDOW_SCHEMA = """
    conv_id bigint, section bigint, window int, n_windows int, n_repeated int, text string,
    loss_spans array<struct<start int, end int>>, over_budget boolean"""
_SUMMARY_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_windows bigint"""


@dataclass(frozen=True)
class TokenBudget:
    """Token limit per window, and limits on the turns and tokens of history that a window may repeat."""

    tokens: int = 2048
    history_turns: int = 4
    history_tokens: int = 512


class _Turn(NamedTuple):
    role: str
    header: str
    body: str
    size: int


def escape(text: str) -> str:
    """Insert an extra backslash between `<` and `|` so the text cannot contain a control token."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into (role, text) pairs."""
    return [(unquote(role), unescape(body)) for role, body in _iter_escaped_turns(text)]


def format_conversations(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    budget: TokenBudget = TokenBudget(),
    section_turns: int = 256,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as windows, ordered per conversation by `section` and `window`.

    A window contains whole turns and ends on an assistant turn where possible. Its first `n_repeated` turns are context
    from earlier windows: the opening system turn, if any, and recent history. Only the first occurrence of an assistant
    turn's text is covered by `loss_spans` (character offsets into `text`, end-exclusive) and `loss_mask` (aligned with
    `input_ids`). Nothing is truncated: a turn that exceeds the budget gets its own window, flagged `over_budget`.
    Windows are planned from token counts, so `input_ids` and `loss_mask` are only computed if selected.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored. A long conversation is split into sections of `section_turns` turns that are formatted in parallel, and
    its `n_windows` is null.
    """
    if (
        budget.tokens < 1
        or section_turns < 1
        or min(budget.history_turns, budget.history_tokens) < 0
    ):
        raise ValueError(
            "Windows and sections must be positive, and history cannot be negative"
        )
    columns = [
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    ]
    sized_df = turns_df.select("conv_id", "turn", *columns).withColumn(
        "n_tokens", tokenizer.count_column(F.col("text"))
    )
    sections_df = _assign_sections(sized_df, section_turns, budget.history_turns)

    def make_formatter():
        return partial(_format_section, encode=tokenizer.encoder(), budget=budget)

    def make_encoder():
        return partial(_encode_window, tokenizer=tokenizer, encode=tokenizer.encoder())

    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    windows_df = map_groups(
        sections_df, ["conv_id", "section"], make_formatter, _WINDOW_SCHEMA, sort_keys
    )
    encoded = map_values(
        F.struct("text", "loss_spans"),
        make_encoder,
        "input_ids array<int>, loss_mask array<boolean>",
    )
    return with_struct_fields(windows_df, encoded, ["input_ids", "loss_mask"])


def plan_windows(
    roles: Sequence[str],
    token_counts: Sequence[int],
    budget: TokenBudget,
    start: int = 0,
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of the repeated context turns and the new turns of each window, beginning at turn `start`."""
    prefix_sums = [0, *accumulate(token_counts)]
    while start < len(token_counts):
        n_system = int(start > 0 and roles[0] == "system")
        capacity = budget.tokens - prefix_sums[n_system]
        min_start = bisect_left(
            prefix_sums,
            prefix_sums[start]
            - min(budget.history_tokens, capacity - token_counts[start]),
        )
        history_start = min(
            start, max(n_system, start - budget.history_turns, min_start)
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
        )
        if end < len(token_counts):
            end = next(
                (
                    boundary
                    for boundary in range(end, start, -1)
                    if roles[boundary - 1] == "assistant"
                ),
                end,
            )
        yield [*range(n_system), *range(history_start, start)], range(start, end)
        start = end


def summarize_windows(windows_df: DataFrame) -> DataFrame:
    """Summarize each conversation from its formatted windows, to verify that no text is lost or trained on twice.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_chars` and `loss_sha256`
    cover the unescaped text in the loss spans. Windows may arrive in any order. A conversation whose windows are still
    contiguous and in order is summarized map-side. Any other is shuffled and streamed through a single task, because
    hashing is sequential.
    """

    def summarize_map_side(adjacent_rows: Iterator[dict]) -> Iterator[tuple]:
        rows = list(adjacent_rows)
        if [row["window"] for row in rows] == list(range(rows[0]["n_windows"] or 0)):
            yield rows[0]["conv_id"], None, _summarize_conversation(rows)
        else:
            yield from ((row["conv_id"], row, None) for row in rows)

    def finalize_summary(group: Iterator[dict]) -> Iterator[tuple]:
        first = next(group)
        summary = first["summary"]
        yield (
            tuple(summary.values())
            if summary
            else _summarize_conversation(row["unread"] for row in chain([first], group))
        )

    projected_df = windows_df.select(
        "conv_id", "section", "window", "n_windows", "n_repeated", "text", "loss_spans"
    )
    partial_schema = f"conv_id bigint, unread {projected_df.schema.simpleString()}, summary struct<{_SUMMARY_SCHEMA}>"
    partial_df = map_adjacent_groups(
        projected_df, ["conv_id", "section"], lambda: summarize_map_side, partial_schema
    )
    return map_groups(
        partial_df,
        ["conv_id"],
        lambda: finalize_summary,
        _SUMMARY_SCHEMA,
        ["unread.section", "unread.window"],
    )


def _summarize_conversation(windows: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for row in windows:
        for role, text in parse_turns(row["text"])[row["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = "".join(
            unescape(row["text"][span["start"] : span["end"]])
            for span in row["loss_spans"]
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(row["text"])
        n_windows += 1
    return (
        row["conv_id"],
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _assign_sections(
    turns_df: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn a `section`, and replicate it (flagged `lent`) to later sections that may need it as context."""
    totals_df = turns_df.groupBy(F.struct("conv_id").alias("conversation")).agg(
        F.count("*").alias("total")
    )
    long_conversations_df = materialize(
        totals_df.filter(F.col("total") > section_turns)
    )
    n_long_turns = long_conversations_df.agg(F.sum("total")).first()[0]
    if not n_long_turns:
        return turns_df.selectExpr(
            "*", "bigint(0) AS section", "false AS lent", "false AS is_long"
        )

    # Wrap the join keys in structs for null-safe equality.
    keyed_df = turns_df.withColumns(
        {"conversation": F.struct("conv_id"), "place": F.struct("conv_id", "turn")}
    )
    turn_counts_df = (
        keyed_df.groupBy("conversation", "place")
        .count()
        .join(long_conversations_df, "conversation")
    )
    offsets_df = with_running_totals(
        turn_counts_df, ["conversation", F.asc_nulls_last("place.turn")], "count"
    )
    start_offsets_df = offsets_df.groupBy("conversation").agg(
        F.min("offset").alias("opening")
    )
    section_ranges_df = join_lookup(
        offsets_df, start_offsets_df, "conversation"
    ).selectExpr(
        "place",
        f"(offset - opening) DIV {section_turns} AS own",
        f"if(offset = opening, total, offset - opening + count - 1 + {history_turns}) DIV {section_turns} AS last",
    )
    section_ranges_df = (
        F.broadcast(section_ranges_df)
        if n_long_turns <= _BROADCAST_TURNS
        else section_ranges_df
    )
    joined_df = keyed_df.join(section_ranges_df, "place", "left").withColumn(
        "is_long", F.isnotnull("own")
    )
    exploded_df = joined_df.fillna(0, ["own", "last"]).withColumn(
        "section", F.explode(F.sequence("own", "last"))
    )
    return exploded_df.selectExpr(
        *turns_df.columns, "section", "section != own AS lent", "is_long"
    )


def _format_section(
    group: Iterator[dict], encode: Callable[[str], list[int]], budget: TokenBudget
) -> Iterator[tuple]:
    rows = list(group)
    turns = []
    overhead = _CONTROL_TOKENS_PER_TURN + len(encode("\n"))
    for row in rows:
        role_line = f"{quote(row['role'])}\n"
        body = escape(row["text"])
        body_tokens = row["n_tokens"] if body == row["text"] else len(encode(body))
        turns.append(
            _Turn(
                row["role"],
                TURN_START + role_line,
                body,
                overhead + len(encode(role_line)) + body_tokens,
            )
        )
    roles = [turn.role for turn in turns]
    token_counts = [turn.size for turn in turns]
    windows = list(
        plan_windows(roles, token_counts, budget, sum(row["lent"] for row in rows))
    )
    n_windows = None if rows[0]["is_long"] else len(windows)

    for window_index, (context_indices, new_indices) in enumerate(windows):
        text, loss_spans, n_tokens = "", [], 0
        for index in (*context_indices, *new_indices):
            turn = turns[index]
            text += turn.header
            if turn.role == "assistant" and index in new_indices:
                loss_spans.append((len(text), len(text) + len(turn.body)))
            text += turn.body + _FOOTER
            n_tokens += turn.size
        window_key = rows[0]["conv_id"], rows[0]["section"], window_index
        yield *window_key, n_windows, len(
            context_indices
        ), text, loss_spans, n_tokens > budget.tokens


def _encode_window(
    window: dict, tokenizer: Tokenizer, encode: Callable[[str], list[int]]
) -> tuple[list, list]:
    input_ids, loss_mask, offset = [], [], 0
    loss_starts = {span["start"] for span in window["loss_spans"]}
    footer_ids = [tokenizer.turn_end, *encode("\n")]
    for role, body in _iter_escaped_turns(window["text"]):
        header_ids = [tokenizer.turn_start, *encode(f"{role}\n")]
        body_ids = encode(body)
        offset += len(f"{TURN_START}{role}\n")
        input_ids += header_ids + body_ids + footer_ids
        loss_mask += (
            [False] * len(header_ids)
            + [offset in loss_starts] * len(body_ids)
            + [False] * len(footer_ids)
        )
        offset += len(body) + len(_FOOTER)
    return input_ids, loss_mask


def _iter_escaped_turns(text: str) -> Iterator[list[str]]:
    """Yield the role and body of each turn without unescaping them."""
    return (
        turn.removeprefix(TURN_START).split("\n", 1)
        for turn in text.split(_FOOTER)[:-1]
    )
