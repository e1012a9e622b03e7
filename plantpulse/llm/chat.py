"""Format conversations as training text, with a loss flag for every segment.

A template states the marks around each role's texts, what a model learns, and
the turn order as a finite-state machine. Texts may hold the marks themselves:
they are escaped, so that no text can pose as a turn, and can be read back.
Everything is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """Marks before and after one role's texts, and whether a model learns the texts."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """How conversations are written.

    ``moves`` maps (state, role) to the next state, from the state "start";
    a conversation may end in the states ``ends``. ``other`` serves roles that
    ``turns`` doesn't name: their name stands on the first line of the turn.

    A mark is a control string with optional spaces around it. The first
    character of a control string may not occur again in any of them, which
    rules out that text and marks together form one. Every role needs a mark of
    its own after its texts, by which turns are told apart.
    """

    turns: dict[str, Turn]
    other: Turn
    moves: dict[tuple[str, str], str]
    ends: tuple[str, ...]

    def __post_init__(self) -> None:
        closing = [t.after.strip() for t in self.all_turns()]
        first = {c[0] for c in self.controls()}
        if not all(closing) or len(set(closing)) < len(closing):
            raise ValueError("every role needs its own mark after its texts")
        if any(f in c[1:] for c in self.controls() for f in first) or any("\\" in c for c in self.controls()):
            raise ValueError("control strings hold a backslash, or a character that begins one of them")

    def all_turns(self) -> list[Turn]:
        return [*self.turns.values(), self.other]

    def controls(self) -> list[str]:
        """All control strings."""
        return sorted({m.strip() for t in self.all_turns() for m in (t.before, t.after)} - {""})

    def _starts(self, backslashes: str) -> str:
        """Pattern of a control string's first character, if that many backslashes and its rest follow."""
        return "|".join(rf"\Q{c[0]}\E(?=\\{backslashes}\Q{c[1:]}\E)" for c in self.controls())

    def escape(self, text: Column) -> Column:
        """Put a backslash behind the first character of every control string, or one more if there are some."""
        return F.regexp_replace(text, self._starts("*"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._starts('+')})\\", "$1")


INSTRUCT = Template(
    turns={
        "system": Turn("[SYS] ", " [/SYS]"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn(" ", "</s>", loss=True),
    },
    other=Turn("[TURN] ", " [/TURN]"),
    moves={
        ("start", "system"): "briefed",
        ("start", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
    ends=("answered",),
)


def format_chats(rows: DataFrame, template: Template = INSTRUCT, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: the conversation's key, ``segments`` and ``fault``.

    ``segments`` holds (text, loss) in order; joined, the texts are the training
    text. ``fault`` says where the turn order first breaks the template's rules,
    and is null if it doesn't; faulty conversations are formatted all the same.

    Turns are ordered by number, then role, then text; null comes first. A null
    text is empty, a null role has an empty name. Repeated rows are turns of
    their own. A null key makes one conversation. An example for training is one
    row, so a conversation has to fit into one.
    """
    entry = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                     F.coalesce(F.col(text), F.lit("")).alias("text"))
    turns = rows.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(entry)).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: _segments(t, template)))
    return turns.select(conversation, segments.alias("segments"), _fault(F.col("turns"), template).alias("fault"))


def _by_role(role: Column, template: Template, value) -> Column:
    """``value`` of the role's turn."""
    found = F.lit(value(template.other))
    for name, turn in template.turns.items():
        found = F.when(role == name, F.lit(value(turn))).otherwise(found)
    return found


def _segments(turn: Column, template: Template) -> Column:
    mark = lambda value: F.struct(_by_role(turn["role"], template, value).alias("text"), F.lit(False).alias("loss"))
    named = F.when(turn["role"].isin(*template.turns), turn["text"]).otherwise(F.concat(turn["role"], F.lit("\n"), turn["text"]))
    said = F.struct(template.escape(named).alias("text"), _by_role(turn["role"], template, lambda t: t.loss).alias("loss"))
    return F.array(mark(lambda t: t.before), said, mark(lambda t: t.after))


def _fault(turns: Column, template: Template) -> Column:
    """Run the state machine over the roles and report its first failure."""
    moves = F.create_map(*[F.lit(x) for (state, role), after in template.moves.items() for x in (f"{state} {role}", after)])
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("n"), F.lit(None).cast("string").alias("fault"))

    def step(at: Column, turn: Column) -> Column:
        after = F.element_at(moves, F.concat(at["state"], F.lit(" "), turn["role"]))
        fault = F.when(after.isNull(), F.format_string("turn %d: %s when %s", at["n"] + 1, turn["role"], at["state"]))
        return F.struct(F.coalesce(after, at["state"]).alias("state"), (at["n"] + 1).alias("n"),
                        F.coalesce(at["fault"], fault).alias("fault"))

    return F.aggregate(turns, start, step, lambda at: F.coalesce(at["fault"], F.when(
        ~at["state"].isin(*template.ends), F.concat(F.lit("ends when "), at["state"]))))


def training_text(segments: Column) -> Column:
    """The text that a model reads."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """The turns of a training text as (role, text), unescaped."""
    closing = "|".join(rf"\Q{t.after}\E" for t in template.all_turns())

    def turn(found: Column) -> Column:
        inside = lambda t: template.unescape(F.substring(found, len(t.before) + 1, F.length(found) - len(t.before + t.after)))
        other = inside(template.other)
        out = F.struct(F.substring_index(other, "\n", 1).alias("role"),
                       F.substring(other, F.locate("\n", other) + 1, F.length(other)).alias("text"))
        for name, t in template.turns.items():
            out = F.when(F.endswith(found, F.lit(t.after)), F.struct(F.lit(name).alias("role"), inside(t).alias("text"))).otherwise(out)
        return out

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s).*?(?:{closing})"), F.lit(0)), turn)


def read_learned(segments: Column, template: Template = INSTRUCT) -> Column:
    """All texts that a model learns, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def digests(rows: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Per conversation: number of turns and digest of their roles and texts, size
    and digest of what a model learns, size of the training text, and ``fault``.
    """
    read = format_chats(rows, template).withColumn("formatted", training_text(F.col("segments"))) \
        .withColumns({"turns": read_turns(F.col("formatted"), template), "learned": read_learned(F.col("segments"), template)})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "fault")
