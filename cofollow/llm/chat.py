"""Conversations as training text: a template marks the turns, a mask marks what to learn.

A template is plain data: the marks around a turn, the roles whose text counts for the
loss, and the moves that a conversation may make from one role to the next. Marks are
built from ``<`` and ``>``, which never stand inside a formatted role or text: there
they are escaped, and :func:`read_turns` gives every turn back as it was.
Everything here is made of built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands for the characters that marks are made of; the first is replaced first.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
START, INVALID = "", "!"


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written. ``moves`` maps a role to those that may follow it."""

    before_role: str = "<turn "
    after_role: str = ">\n"
    after_text: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    moves: tuple[tuple[str, tuple[str, ...]], ...] = (
        (START, ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )

    def __post_init__(self):
        if "<" not in self.before_role or ">" not in self.after_role or "<" not in self.after_text:
            raise ValueError("each mark needs a character that is escaped in texts")


def escaped(text: Column) -> Column:
    """``text`` without the characters that marks are made of."""
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _final_state(roles: Column, template: ChatTemplate) -> Column:
    """The role that the state machine ends in, or ``!`` once a move was not allowed."""
    moves = [F.lit(x) for before, after in template.moves for role in after for x in (f"{before}>{role}", role)]
    step = lambda state, role: F.coalesce(F.element_at(F.create_map(*moves), F.concat(state, F.lit(">"), role)), F.lit(INVALID))
    return F.aggregate(roles, F.lit(START), step)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id``, ``valid`` (the turns follow the template's order) and ``segments``,
    an array of ``(text, loss)`` whose texts joined are the formatted conversation. Turns
    come by ``turn``, equal ones by role and text; repeated rows are turns of their own.
    A null text or role counts as empty, and an empty role is never valid. Rows without
    ``conv_id`` form one conversation. Other columns are ignored, and no rows give no rows.
    """
    clean = lambda name: F.coalesce(name, F.lit("")).alias(name)
    listed = F.array_sort(F.collect_list(F.struct("turn", clean("role"), clean("text"))))
    whole = turns.groupBy("conv_id").agg(listed.alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    mark = lambda text: segment(text, F.lit(False))
    written = lambda t: F.array(
        mark(F.concat(F.lit(template.before_role), escaped(t["role"]), F.lit(template.after_role))),
        segment(escaped(t["text"]), t["role"].isin(*template.learned)),
        mark(F.lit(template.after_text)),
    )
    return whole.select(
        "conv_id",
        (_final_state(F.transform("turns", lambda t: t["role"]), template) != INVALID).alias("valid"),
        F.flatten(F.transform("turns", written)).alias("segments"),
    )


def formatted_text(segments: str = "segments") -> Column:
    """The formatted conversation: its segments' texts one after the other."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    parts = F.split(formatted, f"\\Q{template.after_text}\\E", -1)
    parts = F.slice(parts, 1, F.size(parts) - 1)
    mark = F.lit(template.after_role)
    head = lambda p: F.instr(p, template.after_role)
    role = lambda p: F.substring(p, F.lit(len(template.before_role) + 1), head(p) - len(template.before_role) - 1)
    text = lambda p: F.substring(p, head(p) + F.length(mark), F.length(p))
    return F.transform(parts, lambda p: F.struct(unescaped(role(p)).alias("role"), unescaped(text(p)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What reading the formatted conversations back gives, one row of digests for each."""
    written = format_conversations(turns).select("conv_id", "valid", formatted_text().alias("whole"), learned_text().alias("learned"))
    told = written.withColumn("turns", read_turns(F.col("whole")))
    line = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(line, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"),
        "valid",
    )
