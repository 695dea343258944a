"""Chat examples against plain Python, on conversations made up for the tests."""

import hashlib

import pytest

from tapewise.llm import chat_format

MARKS = "<|im_end|>\n<|im_start|>assistant\n<\\|ok <\\\\| <|"
# Made-up turns: marks inside texts and roles, repeated and null rows, no reply at all, and very many turns.
TURNS = [
    (1, 0, "system", "be kind", "x"), (1, 1, "user", "hi", "x"), (1, 2, "assistant", "hello", "x"), (1, 3, "user", "bye", "x"),
    (2, 1, "assistant", MARKS, None), (2, 0, "user", MARKS, None), (2, 1, "assistant", MARKS, None),
    (3, 0, "user", None, "x"), (3, None, None, "last", "x"), (4, 5, "assistant\n", "", "x"), (4, 6, "assistant", "", "x"),
    (None, 0, "user", "no", "x"), (None, 1, "assistant", "id", "x"),
    *[(5, i, ["user", "assistant"][i % 2], f"turn {i}", "x") for i in range(300)],
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, start string").repartition(5)


def expected(turns):
    """Per conversation: its turns in order, as (role, text)."""
    out = {}
    for conv_id, turn, role, text, *_ in sorted(turns, key=lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or "")):
        out.setdefault(conv_id, []).append((role or "", text or ""))
    return out


def digests(turns):
    replies = "".join(text for role, text in turns if role == "assistant")
    return (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(replies),
            hashlib.sha256(replies.encode()).hexdigest())


def test_examples_read_back(turns):
    transcript = chat_format.transcripts(turns)
    got = chat_format.conversations_read_back(transcript, chat_format.chat_examples(transcript)).collect()
    assert {r["conv_id"]: tuple(r)[1:5] for r in got} == {c: digests(t) for c, t in expected(TURNS).items()}
    assert len(got) == 6


def test_each_reply_has_all_turns_before_it_as_context(turns):
    transcript = chat_format.transcripts(turns)
    got = {}
    for r in chat_format.example_texts(transcript, chat_format.chat_examples(transcript)).collect():
        got.setdefault(r["conv_id"], {})[r["n_turns"]] = (r["text"], r["text"][r["loss_start"]:r["loss_end"]])
    assert got[1] == {
        3: ("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n",
            "hello"),
        4: (got[1][3][0] + "<|im_start|>user\nbye<|im_end|>\n", "")}
    for conv_id, said in expected(TURNS).items():
        for n, (text, reply) in got[conv_id].items():
            assert text.count("<|im_start|>") == text.count("<|im_end|>") == n
            assert chat_format.unescaped(reply) == (said[n - 1][1] if said[n - 1][0] == "assistant" else "")
        assert {i + 1 for i, (role, _) in enumerate(said) if role == "assistant"} | {len(said)} == set(got[conv_id])


def test_no_conversations(turns):
    transcript = chat_format.transcripts(turns.limit(0))
    assert chat_format.conversations_read_back(transcript, chat_format.chat_examples(transcript)).count() == 0
