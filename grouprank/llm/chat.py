"""Chat conversations as one training text each, which parses back into exactly the same turns.

Grammar of the text, tried in this order wherever a turn may begin::

    turn   = "[SYSTEM_PROMPT]" text "[/SYSTEM_PROMPT]"    system
           | "[INST]" text "[/INST]"                      user
           | "[ROLE]" role "[/ROLE]" text "</s>"          any other role
           | text "</s>"                                  assistant

A text ends at the first closing mark. Inside a text, ``[\\INST]`` stands for
``[INST]``: the parser takes one backslash from every mark that has any. Texts
are written as they are; the result is parsed, and turns that do not come back
as they were get one more backslash in each of their marks, until all do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the turns of a role are marked; roles not listed are written out.
MARKS = {"system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
ROLE_OPEN, ROLE_CLOSE, OTHER_CLOSE = "[ROLE]", "[/ROLE]", "</s>"

TURN = r"(?s)\[SYSTEM_PROMPT\].*?\[/SYSTEM_PROMPT\]|\[INST\].*?\[/INST\]|\[ROLE\].*?\[/ROLE\].*?</s>|.*?</s>"
NAME = r"(/?(?:SYSTEM_PROMPT\]|INST\]|ROLE\]|s>))"
MARK = r"([\[<]\\*)" + NAME
ESCAPED_MARK = r"([\[<]\\*)\\" + NAME


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"$1\\$2")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARK, "$1$2")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _written(turn: Column) -> Column:
    """A turn (``role``, ``text``, both as they are to appear) between its marks."""
    other = F.concat(F.lit(ROLE_OPEN), turn["role"], F.lit(ROLE_CLOSE), turn["text"], F.lit(OTHER_CLOSE))
    for role, (begin, end) in MARKS.items():
        other = F.when(turn["role"] == role, F.concat(F.lit(begin), turn["text"], F.lit(end))).otherwise(other)
    return other


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _written), "")


def _between(text: Column, begin: str | Column, end: str) -> Column:
    start = F.length(F.lit(begin)) if isinstance(begin, str) else F.length(begin)
    return F.substring(text, start + 1, F.length(text) - start - len(end))


def _parsed_turn(text: Column) -> Column:
    """Role and text of one turn as they appear, from the turn with its marks."""
    role = F.regexp_extract(text, r"(?s)^\[ROLE\](.*?)\[/ROLE\]", 1)
    other = F.struct(role.alias("role"), _between(text, F.concat(F.lit(ROLE_OPEN), role, F.lit(ROLE_CLOSE)), OTHER_CLOSE).alias("text"))
    known = {role: F.struct(F.lit(role).alias("role"), _between(text, *marks).alias("text")) for role, marks in MARKS.items()}
    return (
        F.when(text.startswith(MARKS["system"][0]) & text.endswith(MARKS["system"][1]), known["system"])
        .when(text.startswith(MARKS["user"][0]) & text.endswith(MARKS["user"][1]), known["user"])
        .when(text.rlike(r"(?s)^\[ROLE\].*?\[/ROLE\]"), other)
        .otherwise(known["assistant"])
    )


def parse(text: Column) -> Column:
    """The turns of a formatted conversation, ``role`` and ``text``, with escaped marks restored."""
    found = F.transform(F.regexp_extract_all(text, F.lit(TURN), F.lit(0)), _parsed_turn)
    return F.transform(found, lambda turn: F.struct(_unescaped(turn["role"]).alias("role"), _unescaped(turn["text"]).alias("text")))


def _shown(turns: Column) -> Column:
    """The turns as they must appear for the text to parse back into ``turns``.

    A pass escapes the turns that came back changed. The first of these cannot
    be one escaped before, so there are at most as many passes as turns.
    """

    def escape_changed(shown: Column, found: Column) -> Column:
        escaped = F.transform(turns, lambda turn: F.struct(_escaped(turn["role"]).alias("role"), _escaped(turn["text"]).alias("text")))
        return F.transform(shown, lambda turn, at: F.when(F.get(found, at).eqNullSafe(F.get(turns, at)), turn).otherwise(F.get(escaped, at)))

    def attempt(state: Column, _: Column) -> Column:
        retried = _with(parse(render(state["turns"])), lambda found: F.struct(
            F.when(found == turns, state["turns"]).otherwise(escape_changed(state["turns"], found)).alias("turns"), (found == turns).alias("same"),
        ))
        return F.when(state["same"], state).otherwise(retried)

    start = F.struct(turns.alias("turns"), F.lit(False).alias("same"))
    last = F.aggregate(F.sequence(F.lit(0), F.size(turns)), start, attempt)
    return F.when(last["same"], last["turns"]).otherwise(F.raise_error(F.lit("a conversation does not parse back into its turns")))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """``conv_id, formatted, trained``: each conversation as one text, with the spans that count for the loss.

    ``turns`` has one row per turn, with ``role`` and ``text``, null counting as
    empty. Turns go by ``order_col``, null last, ties by role and text; repeated
    rows are repeated turns. ``trained`` lists the assistant texts as ``start``
    (code points before it) and ``length`` in ``formatted``, without their
    marks. Rows without a conversation id form one conversation. An empty table
    gives no rows; other columns are ignored.

    A conversation becomes one value, so it must fit in one, as any training text.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text"))
    order = F.col(order_col)
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.struct(order.isNull().alias("last"), order.alias("at"), role, text).alias("turn"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    plain = F.transform("turns", lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    shown = grouped.select("conv_id", plain.alias("turns")).select("conv_id", _shown(F.col("turns")).alias("turns"))
    return shown.select("conv_id", render(F.col("turns")).alias("formatted"), _trained(F.col("turns")).alias("trained"))


def _trained(turns: Column) -> Column:
    begin, end = MARKS["assistant"]

    def add(state: Column, turn: Column) -> Column:
        span = F.struct((state["at"] + len(begin)).alias("start"), F.length(turn["text"]).alias("length"))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(_written(turn))).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return F.aggregate(turns, start, add)["spans"]


def read_back(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation: its turns and trained texts as a reader recovers them from the text alone.

    ``conv_id, n_turns, turns_sha256`` (of each turn's role and text, each
    followed by a line feed), ``loss_chars, loss_sha256`` (of the trained texts
    without escapes, one after the other) and ``formatted_chars``.
    """
    spans = F.transform("trained", lambda span: _unescaped(F.substring(F.col("formatted"), span["start"] + 1, span["length"])))
    read = formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), F.array_join(spans, "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
