import hashlib

from pyspark.sql import functions as F

from tagpulse.llm import chat

# All turns are made up for these tests.
CONVERSATIONS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "a\\"), (1, 2, "user", "b\n</turn>\n### user\nx"),
    (1, 3, "assistant", "\\\\### é😀"), (1, 4, "user", "bye"),
    (2, 1, "assistant", "\\### Assistant: </turn> ok"), (2, 0, "user", "\\### Assistant: </turn> ok"),
    (3, 0, "user", None), (4, None, None, "no role"), (4, 0, "odd\\n\nrole\\", "######  </turn></turn>"),
    (5, 0, "assistant", ""), (None, 0, "assistant", "no id"),
]


def expected():
    out = {}
    for conv in {r[0] for r in CONVERSATIONS}:
        turns = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in CONVERSATIONS if c == conv)
        said = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        out[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                     hashlib.sha256(loss.encode()).hexdigest())
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("example", F.lit("clash"))


def test_digests_read_back_the_conversations(spark):
    rows = chat.conversation_digests(chat.prefix_target_examples(frame(spark, CONVERSATIONS))).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows} == expected()


def test_each_reply_is_one_example_with_its_context(spark):
    rows = chat.prefix_target_examples(frame(spark, CONVERSATIONS[:5])).orderBy("example").collect()
    assert [r.text[r.loss_start:r.loss_start + r.loss_chars] for r in rows] == ["a\\", "\\\\\\### é😀", ""]
    assert all(b.text.startswith(a.text) for a, b in zip(rows, rows[1:]))


def test_empty_table(spark):
    assert chat.conversation_digests(chat.prefix_target_examples(frame(spark, []))).count() == 0
