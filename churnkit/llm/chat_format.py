"""Conversations of many layouts as one training text each, with a mask for the loss.

Data sets store a conversation as a prompt and a response, as a list of
messages, and in other ways.  Each record's nested field paths are hashed, and
the hash selects the mapping that turns the record into ``role, text`` turns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
TURNS = "array<struct<role:string,text:string>>"
SPANS = "array<struct<start:int,length:int>>"

#: A word joiner, which shows nothing, breaks control strings apart.
BREAK = "\u2060"
_OPENING = r"([<\[])"
#: Strings that tokenizers of chat models read as control tokens, after their opening sign and any breaks.
_CONTROL = BREAK + r"*)(\|\w+\|>|/?s>|/?SYS>>|/?INST\])"


@dataclass(frozen=True)
class MessageList:
    """A record with a list of messages; ``names`` translates its names of roles."""

    items: str
    role: str
    text: str
    names: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[str]:
        fields = ", ".join(sorted([self.role, self.text]))
        return [f"OBJECT<{self.items}: ARRAY<OBJECT<{fields}>>>", f"OBJECT<{self.items}: ARRAY<VOID>>"]

    def turns(self, record: Column) -> Column:
        items = F.try_variant_get(record, f"$.{self.items}", f"array<struct<`{self.role}`:string,`{self.text}`:string>>")

        def turn(item: Column) -> Column:
            role = item[self.role]
            for theirs, ours in self.names.items():
                role = F.when(item[self.role] == theirs, ours).otherwise(role)
            return F.struct(role.alias("role"), item[self.text].alias("text"))

        return F.transform(items, turn)


@dataclass(frozen=True)
class FixedFields:
    """A record with one field for each turn, as ``(role, field)`` in the order of the turns."""

    fields: tuple[tuple[str, str], ...]

    def shapes(self) -> list[str]:
        return [f"OBJECT<{', '.join(sorted(name for _, name in self.fields))}>"]

    def turns(self, record: Column) -> Column:
        return F.array(
            *(F.struct(F.lit(role).alias("role"), F.try_variant_get(record, f"$.{name}", "string").alias("text")) for role, name in self.fields)
        )


LAYOUTS = {
    "messages": MessageList("messages", "role", "content"),
    "from_value": MessageList("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    "prompt_response": FixedFields((("user", "prompt"), ("assistant", "response"))),
    "prompt_completion": FixedFields((("user", "prompt"), ("assistant", "completion"))),
    "system_prompt_response": FixedFields((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    "question_answer": FixedFields((("user", "question"), ("assistant", "answer"))),
    "instruction_output": FixedFields((("user", "instruction"), ("assistant", "output"))),
    "instruction_input_output": FixedFields((("user", "instruction"), ("user", "input"), ("assistant", "output"))),
}


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a variant; types and values of the fields do not matter."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9,]+\))?(?=[,>])", ""))


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from a table with one row per turn, ordered by ``turn``, then role and text.

    Repeated rows stay as turns of their own.  Rows without a ``turn`` come
    first, and rows without a ``conv_id`` form one conversation.  Each
    conversation has to fit in memory, as its text does.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.transform("turns", lambda t: t.dropFields("turn")).alias("turns"))


def read_turns(records: DataFrame, layouts: Mapping[str, MessageList | FixedFields] = LAYOUTS) -> DataFrame:
    """``conv_id, layout, turns`` from the variants in ``record``.

    A record whose field paths belong to no layout, a null one included, keeps
    its row with a null ``layout`` and null ``turns``.
    """
    known = [(F.xxhash64(F.lit(shape)), name) for name, layout in layouts.items() for shape in layout.shapes()]
    layout = F.coalesce(*(F.when(F.col("shape") == shape, name) for shape, name in known), F.lit(None).cast("string"))
    turns = F.coalesce(*(F.when(F.col("layout") == name, x.turns(F.col("record"))) for name, x in layouts.items()), F.lit(None).cast(TURNS))
    shaped = records.select("conv_id", "record", fingerprint(F.col("record")).alias("shape"))
    return shaped.select("conv_id", "record", layout.alias("layout")).select("conv_id", "layout", turns.alias("turns"))


def escape_control(text: Column) -> Column:
    """Put one more break into every control string, so that none is left whole; other text stays as it is."""
    return F.regexp_replace(text, f"{_OPENING}({_CONTROL}", f"$1{BREAK}$2$3")


def restore_control(text: Column) -> Column:
    """Undo :func:`escape_control`."""
    return F.regexp_replace(text, f"{_OPENING}{BREAK}({_CONTROL}", "$1$2$3")


def format_chats(talks: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for rows of ``conv_id, turns``.

    Every turn becomes its role and text between marks.  ``loss_spans`` has the
    start and length, in code points, of each text that the model should learn:
    those of the assistant, without marks.  Null roles and texts count as empty
    ones, no turns give an empty text, and null ``turns`` give nulls.
    """

    def clean(part: Column) -> Column:
        return escape_control(F.coalesce(part, F.lit("")))

    def place(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["role"]) + len(START + BETWEEN)
        span = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        spans = F.when(turn["role"] == LEARNED_ROLE, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + F.length(turn["text"]) + len(END)).alias("at"), spans.alias("spans"))

    safe = talks.select("conv_id", F.transform("turns", lambda t: F.struct(clean(t["role"]).alias("role"), clean(t["text"]).alias("text"))).alias("turns"))
    pieces = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit(BETWEEN), t["text"], F.lit(END)))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    spans = F.aggregate("turns", nothing, place, lambda state: state["spans"])
    return safe.select("conv_id", F.array_join(pieces, "").alias("formatted"), spans.alias("loss_spans"))


def read_chats(chats: DataFrame, *more: str) -> DataFrame:
    """``conv_id, turns, loss_text`` from what :func:`format_chats` returns, and the columns in ``more``.

    ``loss_text`` is all text under the loss mask.
    """

    def turn(piece: Column) -> Column:
        parts = F.split(piece, BETWEEN.replace("|", r"\|"), 2)
        return F.struct(
            restore_control(F.substring(parts[0], len(START) + 1, 1 << 30)).alias("role"), restore_control(parts[1]).alias("text")
        )

    pieces = F.split("formatted", END.replace("|", r"\|"))
    turns = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)
    # four bytes a code point, so that each span is found without counting through the text
    wide = F.array_repeat(F.encode("formatted", "UTF-32"), F.size("loss_spans"))
    learned = F.zip_with(
        "loss_spans", wide, lambda span, text: restore_control(F.decode(F.substring(text, span["start"] * 4 + 1, span["length"] * 4), "UTF-32"))
    )
    return chats.select("conv_id", turns.alias("turns"), F.array_join(learned, "").alias("loss_text"), *more)
