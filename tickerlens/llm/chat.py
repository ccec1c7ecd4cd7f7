"""Format conversations for training and find each turn in the formatted text.

The template is a black box: a function from a list of turns to one string. To
learn where a turn went, successive prefixes of the conversation are rendered
and consecutive outputs compared. What the longer output adds is the turn's
span. An output that does not begin with the one before it comes from a
template that rewrites history; its spans would mislead, so they are left out
and the conversation is marked.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.shipping import ship_package

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"
#: Two characters of the private use area, to see where a template puts a turn's text.
PROBES = "\ue000\ue001"


def escaped(text: str) -> str:
    """Add a backslash inside everything that reads like the start of a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between control strings, its role on the first line."""
    role = lambda r: escaped(r.replace("\\", "\\\\").replace("\n", "\\n"))
    return "".join(f"{START}{role(r)}\n{escaped(text)}{END}\n" for r, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given, read back from its output."""
    turns = []
    for piece in formatted.split(START)[1:]:
        role, _, text = piece.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
        turns.append((role, unescaped(text.removesuffix(f"{END}\n"))))
    return turns


def _shared(a: str, b: str) -> int:
    """How many characters two strings have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def turn_spans(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The whole output and, for each turn, where its span and its text begin and end.

    The spans are None if the template rewrites what it wrote for earlier turns.
    A template may end every output with the same closing string, such as a
    prompt for the next answer; it belongs to no turn. The output without turns
    shows it, as the next turn may begin like the prompt.
    """
    before, spans = template([]), []
    closing = _shared(before[::-1], template(turns[:1])[::-1])
    for i, (role, _) in enumerate(turns):
        after = template(turns[:i + 1])
        probe = [template([*turns[:i], (role, mark)]) for mark in PROBES]
        head = _shared(*probe)
        tail = len(probe[0]) - head - 1
        start = len(before) - closing
        if after[:start] != before[:start] or not after.endswith(before[start:]):
            # A template may also close only outputs that have turns.
            start = _shared(before, after)
            if not after.endswith(before[start:]) or spans and start < spans[-1][1]:
                return template(turns), None
        spans.append((start, len(after) - len(before) + start, head, len(after) - tail))
        before = after
    return before, spans


def format_chats(conversations: DataFrame, template: Template = marked_turns, learnt_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format each conversation: conv_id, formatted, rewrites_history, turns and loss.

    ``turns`` has each turn's role, start and end in ``formatted``; ``loss`` has
    the start and end of every text to learn from, those of ``learnt_roles``.
    Offsets count characters. Turns are ordered by ``turn``, then role and text,
    nulls first; repeated rows are repeated turns; null roles and texts are
    empty. Rows with a null conv_id form one conversation. A conversation's
    turns are brought together, as its output is one string.
    """
    ship_package()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chat in batches:
            rows = []
            for conv_id, turns in zip(chat["conv_id"], chat["turns"]):
                turns = [(t["role"], t["text"]) for t in turns]
                text, spans = turn_spans(template, turns)
                found = list(zip((r for r, _ in turns), spans or []))
                rows.append((conv_id, text, spans is None, [{"role": r, "start": s[0], "end": s[1]} for r, s in found],
                             [{"start": s[2], "end": s[3]} for r, s in found if r in learnt_roles]))
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "rewrites_history", "turns", "loss"])

    return chats.mapInPandas(render, "conv_id long, formatted string, rewrites_history boolean, "
                                     "turns array<struct<role string, start int, end int>>, loss array<struct<start int, end int>>")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what can be read back from chats in the default template.

    Columns conv_id, n_turns, turns_sha256 (of role and text, a line end after
    each), loss_chars and loss_sha256 (of the unescaped text to learn from) and
    formatted_chars.
    """
    ship_package()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for chats in batches:
            rows = []
            for conv_id, text, loss in zip(chats["conv_id"], chats["formatted"], chats["loss"]):
                turns = read_turns(text)
                learnt = "".join(unescaped(text[s["start"]:s["end"]]) for s in loss)
                rows.append((conv_id, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), sha(learnt), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss").mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
