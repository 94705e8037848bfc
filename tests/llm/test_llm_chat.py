"""Formatted conversations against plain digests of their rows."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sectorlens.llm import chat, jobs

SCHEMA = "conv_id long, turn long, role string, text string"
# Made up: control strings, broken ones and marks that touch.
PIECES = ["<|turn|>", "<|", "<\\|", "<\\\\|end|>", "</s>", "[INST]", "[/INST]", "[\\INST]", "<", "|", ">", "\\", "s>", " ", "\n", "a", "é日"]


@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_escaping_can_be_undone_and_leaves_no_control_string(text):
    template = chat.ChatTemplate()
    escaped = template.escape(text)
    assert template.unescape(escaped) == text
    assert not any(c in escaped for c in (*template.marks, *template.reserved))


def test_unusable_control_strings_are_refused():
    with pytest.raises(ValueError):
        chat.ChatTemplate(reserved=("<<SYS>>",)).escape("a")


def test_token_spans_against_comparing_all_pairs():
    draw = random.Random(3)
    cuts = sorted(draw.sample(range(200), 60))
    offsets = [(a, b) for a, b in zip(cuts, cuts[1:]) for _ in range(draw.choice([1, 1, 2]))]
    spans = [(cuts[i], cuts[i + draw.choice([0, 1, 4])]) for i in range(0, 50, 6)]
    found = chat.token_spans(spans, offsets)
    for (start, end), a, b in zip(spans, found[::2], found[1::2], strict=True):
        assert [*range(a, b)] == [i for i, (x, y) in enumerate(offsets) if x < end and y > start]


def plain(rows):
    """(conv_id, n_turns, turns digest, loss characters, loss digest) of each conversation."""
    groups = {}
    for conv, turn, role, text in rows:
        groups.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in groups.items():
        turns.sort()
        loss = "".join(text for *_, role, text in turns if role == "assistant")
        out[conv] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for *_, r, t in turns).encode()).hexdigest(),
                     len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def digests(df):
    return {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in df.collect()}


def test_stored_conversations(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/conversations.parquet")
    assert digests(jobs.formatted_chats(stored)) == plain(map(tuple, stored.collect()))


def test_odd_conversations(spark):
    odd = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),  # made up: control strings
           (2, 5, "assistant", None), (2, 5, "assistant", "tie"), (2, 5, "assistant", "tie"), (2, None, None, "first"),
           (None, 1, "assistant", "no key"), (None, 0, "<|end|>", ""), (4, 1, "assistant", " \n\t é日 <|endoftext|>"),
           (5, 0, "assistant", "long " * 100_000)]
    odd += [(3, i, ["user", "assistant"][i % 2], f"turn {i} ") for i in range(9000)]
    rows, tokenizer = spark.createDataFrame(odd, SCHEMA).repartition(3), jobs.tokenizer_path(jobs.CHAT_TOKENIZER)
    for limits in ({}, {"piece_chars": 50, "piece_turns": 7}):
        assert digests(chat.read_conversations(chat.format_conversations(rows, tokenizer, **limits), tokenizer)) == plain(odd)
    assert jobs.formatted_chats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pieces_have_the_ids_of_the_whole():
    turns = [("user", "one two"), ("assistant", "  three\n"), ("user", "")]
    template = chat.ChatTemplate()
    tokenizer = chat.chat_tokenizer(jobs.tokenizer_path(jobs.CHAT_TOKENIZER), template)
    whole = tokenizer.encode(template.render(turns)[0], add_special_tokens=False).ids
    assert tokenizer.decode(whole, skip_special_tokens=False) == template.render(turns)[0]
    assert whole == [i for t in turns for i in tokenizer.encode(template.render([t])[0], add_special_tokens=False).ids]
