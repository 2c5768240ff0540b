"""Chat formatting and its way back. All turns are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tidyframe.llm import chat

TURN = "conv_id long, turn long, role string, text string"


def _formatted(turns):
    return chat.format_conversations(turns.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts")))


def test_control_strings_come_back_from_texts(spark):
    pick = random.Random(3)
    pieces = [*chat.CONTROL, "\\", "<", "[", "|", "s>", "/", "$1", "é漢🎉", "\n", "<\\s>", "[\\\\/INST]"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 12))) for _ in range(400)]
    rows = [(number, 0, pick.choice(texts), text) for number, text in enumerate(texts)]
    found = _formatted(spark.createDataFrame(rows, TURN)).select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [tuple(one) for one in row.turns] == [rows[row.conv_id][2:]]
        inside = row.formatted.removeprefix(chat.START).removesuffix(chat.END).replace(chat.SEPARATOR, "", 1)
        assert not any(control in inside for control in chat.CONTROL)


def test_digests_equal_the_turns(spark):
    texts = [None, "", "</s>[INST] ok [/INST]", "é 漢字 🎉", "<|im_end|>\\", prose(1, 20_000)]
    rows = [(conv, turn, ("user", "assistant", "system", None)[(conv + turn) % 4], texts[(conv * 3 + turn) % 6]) for conv in range(9) for turn in range(conv + 1)]
    turns = spark.createDataFrame([*rows, rows[-1], (None, None, "assistant", "alone")], TURN).withColumn("place", F.lit("clash")).repartition(5)
    found = {row.conv_id: row for row in chat.conversation_report(turns).collect()}
    assert set(found) == {*range(9), None}
    for conv in (*range(9), None):
        own = sorted((t or 0, role or "", text or "") for c, t, role, text in [*rows, rows[-1], (None, None, "assistant", "alone")] if c == conv)
        learned = "".join(text for _, role, text in own if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.conversation_report(turns.limit(0)).count() == 0


def test_parts_leave_placeholders_and_attachments(spark):
    def part(kind, text=None, reference=None, width=None, height=None, seconds=None, pages=None):
        return (kind, text, reference, width, height, seconds, pages)

    first = [part("text", "see <|image|> "), part("image", None, "a.png", 57, 28), part(None, " and "), part("audio", None, "b.wav", seconds=1.5)]
    second = [part("document", None, "c.pdf", pages=2), part("image", None, None), part("text"), part("text", "done")]
    rows = [(1, 1, "assistant", second), (1, 0, "user", first), (2, 0, "user", []), (3, 0, "assistant", None)]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")).collect()}
    content = r"see <\|image|> <|image|> and <|audio|>"
    learned = "<|document|><|image|>done"
    head = f"<|im_start|>user<|im_sep|>{content}<|im_end|><|im_start|>assistant<|im_sep|>"
    assert found[1].formatted == f"{head}{learned}<|im_end|>"
    assert [tuple(one) for one in found[1].loss] == [(len(head), len(learned))]
    assert [tuple(one) for one in found[1].attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("image", None, 1)]
    assert found[2].formatted == "<|im_start|>user<|im_sep|><|im_end|>" and found[3].n_turns == 1
    assert found[2].attachments == found[3].attachments == []
