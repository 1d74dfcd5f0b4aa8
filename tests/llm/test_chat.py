"""Formatted conversations read back as the turns that went in. All turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from grouprank.llm.chat import format_conversations, parse, read_back

SCHEMA = "conv_id long, turn long, role string, text string, turns int"
PARTS = ["[INST]", "[/INST]", "</s>", "[ROLE]", "[/ROLE]", "[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]", "\\", "[", "<", "s>", "INST]", "/", "a", "\n", "ü",
         "$1", "[\\INST]", "<\\/s>", "<\\\\/s>"]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        turns[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    out = {}
    for conv_id, found in turns.items():
        found.sort()
        loss = "".join(text for *_, role, text in found if role == "assistant")
        out[conv_id] = (len(found), sha256("".join(f"{role}\n{text}\n" for *_, role, text in found)), len(loss), sha256(loss))
    return out


def test_texts_full_of_marks_come_back(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", "system", "tool", "", None, "[/ROLE]", "us\ner"]
    rows = [
        (conv_id, rng.choice([turn, None, 1]), rng.choice(roles), rng.choice([None, "", "".join(rng.choices(PARTS, k=rng.randrange(1, 9)))]), 1)
        for conv_id in range(200) for turn in range(rng.randrange(1, 9))
    ]
    rows += [(None, 0, "user", "no id", 1), (500, 0, "user", "[INST] " * 20_000, 1), (500, 1, "assistant", "x " * 500_000, 1)] + rows[:3]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert {row.conv_id: tuple(row)[1:5] for row in read_back(format_conversations(turns)).collect()} == expected(rows)
    assert format_conversations(turns.limit(0)).isEmpty()


def test_only_conflicting_turns_are_escaped(spark):
    rows = [(1, 0, "user", "What does [INST] mean?", 1), (1, 1, "assistant", "It opens a turn; </s> ends one.", 1), (1, 2, "user", "So [/INST] too?", 1)]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    text, spans = formatted.select("formatted", "trained").first()
    assert text == "[INST]What does [INST] mean?[/INST]It opens a turn; <\\/s> ends one.</s>[INST]So [\\/INST] too?[/INST]"
    assert [text[start : start + length] for start, length in spans] == ["It opens a turn; <\\/s> ends one."]
    assert [tuple(turn) for turn in formatted.select(parse(F.col("formatted")).alias("turns")).first().turns] == [row[2:4] for row in rows]
