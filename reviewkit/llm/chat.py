"""Chat formatting: turns to marked-up text with a loss flag per segment.

A finite-state machine over roles checks the order of turns; a template says
how a turn is marked and whose text counts for the loss. Texts can say
anything: what would read as a mark is escaped and comes back unchanged.
All of it is made of Spark's own expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ChatTemplate(NamedTuple):
    """Marks around a turn, the roles that are learned from, and which role may follow which.

    Marks hold angle brackets, which are escaped in roles and texts. The empty
    role stands for the start; a conversation may end after ``final`` roles.
    """

    before: str = "<turn "
    between: str = ">"
    after: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")), ("system", ("user",)), ("user", ("assistant",)), ("assistant", ("user", "tool")), ("tool", ("assistant",)))
    final: tuple[str, ...] = ("assistant",)


# Backslash first, so that the escapes' own backslashes stay single.
_ESCAPES = (("\\", "\\\\"), ("<", "\\l"), (">", "\\g"))


def escaped(text: Column) -> Column:
    """Text without angle brackets, reversible by ``unescaped``."""
    for plain, safe in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    """Undo ``escaped``: double backslashes split the text into parts whose single ones start an escape."""
    parts = F.split(text, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\l"), F.lit("<")), F.lit("\\g"), F.lit(">"))), "\\")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format each conversation's rows by turn.

    Returns ``conv_id``, ``segments`` (text and loss flag; end to end they are
    the formatted conversation) and ``valid``, whether the roles follow the
    template's order. Invalid conversations are formatted all the same. Null
    roles and texts count as empty; equal turn numbers go by role, then text;
    repeated rows are repeated turns; null conv_ids form one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.before), escaped(turn["role"]), F.lit(template.between))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(turn["text"]).alias("text"), turn["role"].isin(*template.learned).alias("loss")),
                       F.struct(F.lit(template.after).alias("text"), F.lit(False).alias("loss")))

    def step(state: Column, turn: Column) -> Column:
        allowed = [(state == before) & turn["role"].isin(*after) for before, after in template.follows]
        return F.when(state.isNull() | ~F.greatest(*allowed), F.lit(None)).otherwise(turn["role"])
    last = F.aggregate("turns", F.lit(""), step)
    return whole.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), F.coalesce(last.isin(*template.final), F.lit(False)).alias("valid"))


def formatted_text(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Roles and texts back from a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"\Q" + template.after + r"\E", -1), lambda b: b != "")

    def turn(block: Column) -> Column:
        mark = F.instr(block, template.between)
        return F.struct(unescaped(F.substring(block, F.lit(len(template.before) + 1), mark - len(template.before) - 1)).alias("role"),
                        unescaped(F.substring(block, mark + len(template.between), F.length(block))).alias("text"))
    return F.transform(blocks, turn)
