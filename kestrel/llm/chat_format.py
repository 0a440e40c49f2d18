"""Chat conversations as training text, with a loss flag for every piece of it.

A :class:`ChatTemplate` declares the marks around turns, the roles whose texts are learned,
and a finite-state machine over the roles. Everything is a column expression.

A turn is written as ``### User: hello</turn>`` and a line end. Texts may hold such marks
themselves. There, a backslash goes behind the first character of each mark, and every
backslash is doubled, so no mark is left whole and the text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.staging import spare_names


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and in which order they may come.

    ``names`` has the name of each known role in the marks; other roles stand there in
    brackets. ``follows`` is the state machine: the state is the role of the last turn
    (``""`` at the start) and lists the roles that may come next. A conversation is
    complete when it stops in one of the ``final`` states.
    """

    opening: str = "### "
    colon: str = ": "
    closing: str = "</turn>\n"
    names: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for mark in (self.colon, self.closing.strip()):
            if len(mark) < 2 or mark[0] in mark[1:] or "\\" in mark:
                raise ValueError(f"a mark needs two characters, a first one that does not return, and no backslash: {mark!r}")
        if any(name.startswith("(") or self.colon in name or "\\" in name for name in self.names.values()):
            raise ValueError("names may hold no bracket at the start, no colon mark and no backslash")

    def _marks(self) -> list[str]:
        return [self.closing.strip(), *(self.opening + name + self.colon for name in self.names.values())]

    def escaped(self, text: Column, marks: list[str] | None = None) -> Column:
        """``text`` without a whole mark in it; :func:`unescaped` undoes it."""
        starts = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in marks or self._marks())
        return F.regexp_replace(text, rf"\\|{starts}", r"$0\\")

    def header(self, role: Column) -> Column:
        """The mark before a turn of ``role``."""
        name = F.concat(F.lit("("), self.escaped(role, [self.colon, self.closing.strip()]), F.lit(")"))
        for known, shown in self.names.items():
            name = F.when(role == known, F.lit(shown)).otherwise(name)
        return F.concat(F.lit(self.opening), name, F.lit(self.colon))

    def allows(self, state: Column, role: Column) -> Column:
        """Whether the state machine has a step from ``state`` with ``role``."""
        steps = [F.struct(F.lit(a).alias("state"), F.lit(b).alias("role")) for a, after in self.follows.items() for b in after]
        return F.struct(state.alias("state"), role.alias("role")).isin(*steps) if steps else F.lit(False)


def unescaped(text: Column) -> Column:
    """The text that :meth:`ChatTemplate.escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation with its training text in segments.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``,
    ``n_turns``, ``first_break`` (number, from 0, of the first turn that the state machine
    does not allow; null if all are allowed), ``complete`` (all are allowed and the last one
    ends in a final state) and ``segments``, an array of ``text`` and ``loss``: the joined
    texts are the formatted conversation, and ``loss`` marks what a model learns to write.

    Turns go by ``turn``, missing numbers first; equal numbers by role and text. Repeated
    rows stay turns of their own. Missing roles and texts count as empty, and conversations
    without an id form one. Conversations that break the order are formatted like the
    others. Further columns are ignored. One conversation becomes one row, so it must fit
    in a task's memory; nothing else is gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumns({"place": F.row_number().over(by_turn) - 1,
                             "state": F.coalesce(F.lag("role").over(by_turn), F.lit(""))})
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    rows = rows.select("conv_id", "place", "role", template.allows(F.col("state"), F.col("role")).alias("allowed"), F.array(
        segment(template.header(F.col("role")), F.lit(False)),
        segment(template.escaped(F.col("text")), F.col("role").isin(*template.learned)),
        segment(F.lit(template.closing), F.lit(False))).alias("segments"))
    joined = rows.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.min(F.when(~F.col("allowed"), F.col("place"))).alias("first_break"),
        F.max_by("role", "place").isin(*template.final).alias("ended"),
        F.sort_array(F.collect_list(F.struct("place", "segments"))).alias("turns"))
    return joined.select("conv_id", "n_turns", "first_break", (F.col("first_break").isNull() & F.col("ended")).alias("complete"),
                         F.flatten("turns.segments").alias("segments"))


def parse_conversation(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns, an array of ``role`` and ``text``, of a formatted conversation."""
    pieces = F.split(formatted, re.escape(template.closing))
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing follows the last mark

    def turn(piece: Column) -> Column:
        name = F.substring_index(F.substr(piece, F.lit(len(template.opening) + 1)), template.colon, 1)
        role = unescaped(F.substr(name, F.lit(2), F.length(name) - 2))
        for known, shown in template.names.items():
            role = F.when(name == shown, F.lit(known)).otherwise(role)
        text = F.substr(piece, F.length(name) + len(template.opening) + len(template.colon) + 1)
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What a reader finds in every formatted conversation, as counts and digests.

    ``n_turns`` and ``turns_sha256`` (role, line end, text and line end of each turn) come
    from the joined text alone; ``loss_chars`` and ``loss_sha256`` from the segments under
    the loss mask, unescaped and joined; ``formatted_chars`` is the length of the text.
    Also ``first_break`` and ``complete`` as in :func:`format_conversations`.
    """
    rows = format_conversations(turns, template)
    rows = rows.withColumn("formatted", F.array_join("segments.text", ""))
    rows = rows.withColumns({
        "read": parse_conversation(F.col("formatted"), template),
        "learned": F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")})
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "first_break", "complete")
