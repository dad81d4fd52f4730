r"""Chat records of any layout as marked-up training text.

Chat datasets name the same things differently: a list of messages, a conversation of people, or a
prompt and its answer. A record's fingerprint is the hash of the sorted paths of the fields it
holds; it selects a declared layout, whose mapping turns the record into turns of a role and a text.

The text of a conversation is, turn after turn::

    <turn user>
    What is new?</turn>

What looks like a mark inside a text gets a backslash after its ``<`` (``</turn>`` becomes
``<\/turn>``, ``<\/turn>`` becomes ``<\\/turn>``), which reading takes away again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.expressions import with_value

TURNS = "array<struct<role:string,text:string>>"
SPANS = "array<struct<start:int,end:int>>"
END = "</turn>\n"


@dataclass(frozen=True)
class Layout:
    """Where one kind of record keeps its turns.

    ``parts`` are (role, field) in the order of the turns. With a ``list_field``, that field holds
    a list of turns, and ``parts`` is the one pair of fields that name a turn's role and text.
    A record has the layout if it holds all fields of the parts; ``optional`` ones may be missing.
    """

    name: str
    parts: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()
    list_field: str | None = None
    role_names: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        if self.list_field:
            return [self.list_field, *(f"{self.list_field}.{f}" for f in self.parts[0])]
        return [field for _, field in self.parts]

    def signatures(self) -> list[str]:
        """Every set of paths that records of this layout may hold."""
        spare = [p for p in self.paths() if p in self.optional]
        needed = set(self.paths()) - set(spare)
        return [_signature(needed | set(more)) for n in range(len(spare) + 1) for more in combinations(spare, n)]


def _signature(paths: set[str]) -> str:
    return "\n".join(sorted(paths))


LAYOUTS = (
    Layout("messages", (("role", "content"),), ("messages.role", "messages.content"), "messages"),
    Layout(
        "conversations", (("from", "value"),), ("conversations.from", "conversations.value"), "conversations",
        (("human", "user"), ("gpt", "assistant")),
    ),
    Layout("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "completion")), ("system",)),
    Layout("question", (("system", "system"), ("user", "question"), ("assistant", "answer")), ("system",)),
    Layout("instruction", (("user", "instruction"), ("user", "input"), ("assistant", "output")), ("input",)),
)


def field_paths(fields: Column, items: Column, layouts: Sequence[Layout]) -> Column:
    """Paths of a record's fields that some layout mentions, sorted and joined by line breaks."""
    known = F.lit(sorted({p for layout in layouts for p in layout.paths()}))
    inner = F.array_distinct(F.flatten(F.transform(items, F.map_keys)))
    lists = [
        F.when(F.map_contains_key(fields, layout.list_field), F.transform(inner, lambda k, f=layout.list_field: F.concat(F.lit(f"{f}."), k)))
        for layout in layouts if layout.list_field
    ]
    none = F.array().cast("array<string>")
    held = F.concat(F.map_keys(fields), *(F.coalesce(paths, none) for paths in lists))
    return F.array_join(F.array_sort(F.array_intersect(held, known)), "\n")


def turns_of(layout: Layout, fields: Column, items: Column) -> Column:
    """The turns of a record by a layout's mapping; a missing role or text is empty."""
    text = lambda value: F.coalesce(value, F.lit(""))
    if not layout.list_field:
        turns = [
            F.when(F.lit(field not in layout.optional) | (text(fields[field]) != ""),
                   F.struct(F.lit(role).alias("role"), text(fields[field]).alias("text")))
            for role, field in layout.parts
        ]
        return F.array_compact(F.array(*turns)).cast(TURNS)
    role_field, text_field = layout.parts[0]

    def turn(item: Column) -> Column:
        role = text(item[role_field])
        named = role
        for theirs, ours in layout.role_names:
            named = F.when(role == theirs, F.lit(ours)).otherwise(named)
        return F.struct(named.alias("role"), text(item[text_field]).alias("text"))

    return F.coalesce(F.transform(items, turn), F.array()).cast(TURNS)


def canonical_turns(records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (role, text) to rows that hold a JSON record.

    The fingerprint of the record's field paths selects the layout; fields that no layout mentions
    play no part. A record that is null, no JSON object or of an unknown layout keeps its row with
    both columns null. A null text or role is empty. Existing columns of these names are replaced.
    """
    # columns are found by place, so that a table's own columns may have any name
    kept = records.drop("layout", "turns").columns
    rows = records.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.from_json(F.col(f"`{record_col}`"), "map<string,string>").alias("fields"))
    lists = [F.col("fields")[layout.list_field] for layout in layouts if layout.list_field]
    items = F.from_json(F.coalesce(*lists, F.lit(None).cast("string")), "array<map<string,string>>")
    rows = rows.withColumn("items", F.coalesce(items, F.array().cast("array<map<string,string>>")))
    rows = rows.withColumn("fingerprint", F.xxhash64(field_paths(F.col("fields"), F.col("items"), layouts)))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        fits = F.col("fingerprint").isin([F.xxhash64(F.lit(s)) for s in layout.signatures()])
        name = F.when(fits, F.lit(layout.name)).otherwise(name)
        turns = F.when(fits, turns_of(layout, F.col("fields"), F.col("items"))).otherwise(turns)
    return rows.select("row.*", name.alias("layout"), turns.alias("turns"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def format_chats(chats: DataFrame, learned_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to rows with ``turns`` (role, text).

    ``loss_spans`` are the texts to learn, those of ``learned_roles``, as (start, end) in bytes of
    the formatted text in UTF-8. No turns give an empty text; null turns give null. One
    conversation is one row, so it must fit in a task's memory.
    """
    header = lambda turn: F.concat(F.lit("<turn "), F.url_encode(turn["role"]), F.lit(">\n"))
    pieces = F.transform("turns", lambda t: F.struct(
        header(t).alias("header"), escaped(t["text"]).alias("text"), t["role"].isin(list(learned_roles)).alias("learned")
    ))

    def place(done: Column, piece: Column) -> Column:
        start = done["at"] + F.octet_length(piece["header"])
        end = start + F.octet_length(piece["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(SPANS)
        spans = F.when(piece["learned"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    both = with_value(pieces, lambda p: F.struct(
        F.array_join(F.transform(p, lambda x: F.concat(x["header"], x["text"], F.lit(END))), "").alias("formatted"),
        F.aggregate(p, start, place)["spans"].alias("loss_spans"),
    ))
    return chats.withColumn("_both", F.when(F.col("turns").isNotNull(), both)).withColumns(
        {"formatted": F.col("_both.formatted"), "loss_spans": F.col("_both.loss_spans")}
    ).drop("_both")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.filter(F.split(formatted, END), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.regexp_extract(part, "^<turn ([^>]*)>", 1)).alias("role"),
        unescaped(F.regexp_replace(part, "^<turn [^>]*>\n", "")).alias("text"),
    ))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask of a formatted conversation."""
    return with_value(formatted.cast("binary"), lambda text: F.transform(
        loss_spans, lambda s: unescaped(F.substring(text, s["start"] + 1, s["end"] - s["start"]).cast("string"))
    ))
