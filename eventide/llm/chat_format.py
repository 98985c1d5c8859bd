"""Chat conversations as training text, with the spans to learn from.

The template is a black box: a function from turns to text. Rendering one more
turn at a time and comparing consecutive outputs shows which characters each
turn added, so spans need no knowledge of the template. A template that changes
what it wrote for earlier turns is found by the same comparison.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

LEARNED_ROLE = "assistant"
PROBES = ("a", "z")  # texts without a character in common, to locate a turn's text by
LOOKBACK = 1  # earlier turns rendered with a new one where a template only appends

# Control strings of the template. A text that holds one gets a mark after the
# string's first character; a text that holds such a mark gets one more.
OPEN, CLOSE, HEADER_END, MARK = "<|turn:", "<|end|>", "|>", "\\"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """``text`` without any control string of the template."""
    return _CONTROL.sub(lambda m: f"<{MARK}{m[1]}|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: f"<{m[1]}|", text)


def escape_role(role: str) -> str:
    """A role cannot end its own header."""
    return escape(role).replace("%", "%25").replace("|", "%7C")


def marked_turns(turns: list[Turn]) -> str:
    """The default template: a header with the role, the text, an end mark."""
    return "".join(f"{OPEN}{escape_role(role)}{HEADER_END}{escape(text)}{CLOSE}" for role, text in turns)


marked_turns.only_appends = True  # a turn's text depends on no other turn


def marked_role(piece: str) -> str:
    """The role that one turn's output names in the default template."""
    role = piece[len(OPEN):piece.index(HEADER_END, len(OPEN))]
    return unescape(role.replace("%7C", "|").replace("%25", "%"))


def text_span(template: Template, before: list[Turn], role: str, old: str, new: str) -> tuple[int, int] | None:
    """Where ``new`` holds the text of its last turn, whose earlier turns gave ``old``.

    The same turn is rendered with two other texts: what both outputs share
    before and after them is the template's. None where the template leaves the
    text out, or writes something else around it for this text.
    """
    one, other = (template([*before, (role, probe)]) for probe in PROBES)
    if one == other:
        return None
    known = len(old) if one.startswith(old) and other.startswith(old) else 0
    start = known + len(os.path.commonprefix([one[known:], other[known:]]))
    after = os.path.commonprefix([one[start:][::-1], other[start:][::-1]])[::-1]
    end = len(new) - len(after)
    if end < start or not new.startswith(one[:start]) or not new.endswith(after):
        return None
    return start, end


def added_text(template: Template, before: list[Turn], turn: Turn) -> tuple[str, int, int | None, int | None]:
    """What ``turn`` adds to the output, and where its own text is.

    Gives the added piece, the number of characters at the end of the earlier
    output that it replaces (zero for a template that only appends), and start
    and end of the turn's text in the piece.
    """
    old, new = template(before), template([*before, turn])
    kept = len(old) if new.startswith(old) else len(os.path.commonprefix([old, new]))
    span = text_span(template, before, turn[0], old, new)
    if span is None:
        return new[kept:], len(old) - kept, None, None
    kept = min(kept, span[0])  # a text may begin like what it replaces
    return new[kept:], len(old) - kept, span[0] - kept, span[1] - kept


def format_turns(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per turn: ``piece``, the text it adds to its conversation's output.

    Rows are read in order of (conv_id, turn), one batch after another. Each turn
    is rendered together with all turns before it, as a template may depend on
    any of them. A template with a true attribute ``only_appends`` declares that
    it does not; only its last turn is then kept, so that a conversation
    may have any number of turns. ``rewritten`` counts the characters of earlier
    output that the turn changed; it is zero throughout for a template that only
    appends. ``text_start`` and ``text_end`` bound the turn's text in ``piece``,
    null where the template does not write it. A null
    text or role counts as empty; repeated rows are turns of their own; a null
    conv_id is a conversation like any other.
    """
    schema = "conv_id long, turn long, role string, piece string, rewritten long, text_start long, text_end long"
    kept_turns = slice(-LOOKBACK if getattr(template, "only_appends", False) else None, None)

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, before = object(), []
        for batch in batches:
            added = []
            for conv, role, text in zip(batch["conv_key"], batch["role"], batch["text"]):
                if conv != current:
                    current, before = conv, []
                added.append(added_text(template, before, (role, text)))
                before = [*before, (role, text)][kept_turns]
            pieces, changed, starts, ends = zip(*added) if added else [()] * 4
            yield pd.DataFrame({"conv_id": batch["conv_id"].astype("Int64"), "turn": batch["turn"].astype("Int64"),
                                "role": batch["role"], "piece": pieces, "rewritten": changed,
                                "text_start": pd.array(starts, "Int64"), "text_end": pd.array(ends, "Int64")})

    ordered = (conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_key"))
        .repartition("conv_key").sortWithinPartitions("conv_key", "turn", "role", "text"))
    return ordered.mapInPandas(render, schema)


def read_back(formatted: DataFrame, role_of: Callable[[str], str] | None = None,
              plain: Callable[[str], str] = str) -> DataFrame:
    """Per conversation, what its formatted text says: turns, and the part to learn.

    Works for any template, by the located spans. ``role_of`` reads the role from
    a turn's piece, else it is taken from the rows; ``plain`` undoes the template's
    escapes. A turn whose text the template leaves out counts as empty.
    Takes the rows in the order in which :func:`format_turns` returns them and
    keeps running digests, never a whole conversation.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None

        def row():
            return (current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

        for batch in batches:
            done = []
            convs = batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None)
            starts, ends = (batch[c].fillna(0).astype(int) for c in ("text_start", "text_end"))
            for conv, role, piece, start, end in zip(convs, batch["role"], batch["piece"], starts, ends):
                if conv != current or state is None:
                    if state is not None:
                        done.append(row())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role = role_of(piece) if role_of else role
                text = plain(piece[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[4] += len(piece)
                if role == LEARNED_ROLE:
                    state[2] += len(text)
                    state[3].update(text.encode())
            yield frame(done)
        if state is not None:
            yield frame([row()])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
        return out.astype({"conv_id": "Int64"})

    return formatted.mapInPandas(digest, schema)


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text."""
    return read_back(format_turns(conversations), marked_role, unescape)
