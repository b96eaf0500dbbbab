"""Chat formatting: conversations as text segments with a loss flag each, from a declarative template.

The template names the control strings around each turn, the roles whose text
the model learns from, and the turn order as a finite-state machine. All of
it runs as column expressions.

Control strings all begin with the template's ``lead`` (two characters).
Inside roles and texts a backslash is put between the two characters, and one
more into every occurrence that already has some, so no text can contain a
control string and ``parse_formatted`` gets the exact text back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID = "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written and which order of roles is valid.

    A turn is ``turn`` + role + ``body`` + text + ``end``. ``order`` maps
    (state, role) to the next state; a pair that is missing is out of order. A
    conversation must stop in one of ``final``.
    """

    lead: str = "<|"
    turn: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    order: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "ready",
            ("start", "user"): "asked",
            ("ready", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    final: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        if len(self.lead) != 2 or self.lead[0] == self.lead[1] or "\\" in self.lead:
            raise ValueError("lead must be two different characters, none of them a backslash")
        if not all(mark.startswith(self.lead) for mark in (self.turn, self.body, self.end)):
            raise ValueError("every control string must begin with lead")


def _literal(text: str) -> str:
    """``text`` as a regular expression that matches itself."""
    return "".join(f"\\x{{{ord(c):x}}}" for c in text)


def escape(text: Column, template: ChatTemplate) -> Column:
    first, second = template.lead
    pattern = f"{_literal(first)}(\\\\*)(?={_literal(second)})"
    return F.regexp_replace(text, pattern, _replacement(first) + "$1\\\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    first, second = template.lead
    pattern = f"{_literal(first)}\\\\(\\\\*)(?={_literal(second)})"
    return F.regexp_replace(text, pattern, _replacement(first) + "$1")


def _replacement(char: str) -> str:
    return f"\\{char}" if char in "$\\" else char


def final_state(turns: Column, template: ChatTemplate) -> Column:
    """The state the machine is in after all turns; ``invalid`` once a turn is out of order."""
    steps = F.create_map(*[F.lit(x) for (state, role), to in template.order.items() for x in (f"{state}\n{role}", to)])
    return F.aggregate(
        turns,
        F.lit(template.start),
        lambda state, turn: F.coalesce(F.try_element_at(steps, F.concat_ws("\n", state, turn["role"])), F.lit(INVALID)),
    )


def format_conversations(
    rows: DataFrame, template: ChatTemplate | None = None, key: str = "conv_id", turn: str = "turn"
) -> DataFrame:
    """One row per conversation: ``key``, ``segments`` and ``valid_order``.

    ``rows`` has one row per turn with ``role`` and ``text``; other columns are
    ignored. Turns are put in order of ``turn`` (null first), ties by role and
    text; repeated rows are repeated turns. A null role or text counts as
    empty. ``segments`` is an array of (text, loss): concatenated, the texts
    are the training text; the loss flag is true on the texts of the learned
    roles alone. Conversations out of order are formatted too, with
    ``valid_order`` false, so the caller decides about them.
    """
    t = template or ChatTemplate()
    clean = rows.select(
        F.col(key).alias("key"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("turn"),
    )
    turns = F.col("turns")

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(x: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(t.turn), escape(x["role"], t), F.lit(t.body)), F.lit(False)),
            segment(escape(x["text"], t), x["role"].isin(*t.learned)),
            segment(F.lit(t.end), F.lit(False)),
        )

    return (
        clean.groupBy("key")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select(
            F.col("key").alias(key),
            F.flatten(F.transform(turns, segments)).alias("segments"),
            final_state(turns, t).isin(*t.final).alias("valid_order"),
        )
    )


def formatted_text(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """All text under the loss mask as it was before escaping, in order, with nothing between."""
    t = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], t)), "")


def parse_formatted(text: Column, template: ChatTemplate | None = None) -> Column:
    """The turns, an array of (role, text), read back from a formatted text."""
    t = template or ChatTemplate()
    pieces = F.filter(F.split(text, _literal(t.end)), lambda piece: piece != "")

    def parse(piece: Column) -> Column:
        parts = F.split(F.substring(piece, F.lit(len(t.turn) + 1), F.length(piece)), _literal(t.body))
        return F.struct(unescape(parts[0], t).alias("role"), unescape(parts[1], t).alias("text"))

    return F.transform(pieces, parse)


def training_digest(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Per conversation, what a reader gets back from the formatted text.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed,
    text, line feed per turn), ``loss_chars`` and ``loss_sha256`` of the
    learned text, ``formatted_chars`` and ``valid_order``. Two exports of one
    dataset can be compared by it without comparing texts.
    """
    formatted = format_conversations(rows, template).select(
        "conv_id",
        "valid_order",
        formatted_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments"), template).alias("learned"),
    )
    turns = parse_formatted(F.col("formatted"), template)
    spelled = lambda x: F.array_join(F.transform(x, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("turns", turns).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spelled(F.col("turns")), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
