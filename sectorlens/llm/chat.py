"""Conversations as token ids, with the stretches a model is to learn from."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer, processors

from sectorlens.llm.batches import by_size, quoted
from sectorlens.sources.shipping import ship_package

# Conversations are rendered whole up to so many turn numbers and characters, longer ones in pieces that end with a turn.
PIECE_TURNS = 4096
PIECE_CHARS = 1 << 22
# Characters that are encoded together.
TOGETHER = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """``turn`` role ``text`` text ``end`` for each turn, with control strings inside roles and texts escaped.

    A control string is broken by a backslash after its first character; one that already
    has backslashes there gets one more, so that taking one away restores every text.
    ``reserved`` lists control strings of models besides those of the template.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.turn, self.text, self.end

    @cached_property
    def _places(self) -> tuple[re.Pattern[str], re.Pattern[str]]:
        controls = sorted({*self.marks, *self.reserved})
        starts = {"\\", *(c[0] for c in controls)}
        if any(len(c) < 2 or starts & set(c[1:]) for c in controls):
            raise ValueError("control strings need two characters, and none may begin or break another inside itself")

        def pattern(backslashes: str) -> re.Pattern[str]:
            return re.compile("|".join(
                f"(?<={re.escape(c[0])}){backslashes}(?={re.escape(c[1:])})" for c in controls))

        return pattern(r"\\*"), pattern(r"\\+")

    def escape(self, text: str) -> str:
        return self._places[0].sub(lambda m: m.group() + "\\", text)

    def unescape(self, text: str) -> str:
        return self._places[1].sub(lambda m: m.group()[1:], text)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The formatted turns, and where each text lies in them."""
        parts, spans, at = [], [], 0
        for role, text in turns:
            head, body = f"{self.turn}{self.escape(role)}{self.text}", self.escape(text)
            spans.append((at + len(head), at + len(head) + len(body)))
            parts += [head, body, self.end]
            at = spans[-1][1] + len(self.end)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The turns of a formatted conversation."""
        turns = (part.removesuffix(self.end).split(self.text, 1) for part in formatted.split(self.turn)[1:])
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def token_spans(spans: list[tuple[int, int]], offsets: list[tuple[int, int]]) -> list[int]:
    """For each of the character spans, the first token that reaches into it and the first one after it.

    ``offsets`` holds the start and end of every token, both in ascending order, so each
    bound is found by halving what is left of them.
    """
    out = [0]
    for start, end in spans:
        first = bisect_right(offsets, start, lo=out[-1], key=itemgetter(1))
        out += [first, bisect_left(offsets, end, lo=first, key=itemgetter(0))]
    return out[1:]


_TOKENIZERS: dict[tuple[str, ChatTemplate], Tokenizer] = {}


def chat_tokenizer(tokenizer_file: str, template: ChatTemplate) -> Tokenizer:
    """The byte-level tokenizer with the template's marks as tokens of their own; one for each Python worker."""
    if (key := (tokenizer_file, template)) not in _TOKENIZERS:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([*template.marks])
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        _TOKENIZERS[key] = tokenizer
    return _TOKENIZERS[key]


def token_bytes(tokenizer: Tokenizer, marks: tuple[str, ...]) -> list[bytes]:
    """The bytes that each id stands for.

    Byte-level vocabularies write bytes as characters: printable ones of Latin-1 as
    themselves, all others, in order, as the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    out = [b""] * (1 + max(vocabulary.values()))
    for token, number in vocabulary.items():
        out[number] = token.encode() if token in marks else bytes(map(of.__getitem__, token))
    return out


_FORMATTED = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("n_turns", pa.int64()), ("ids", pa.list_(pa.int32())),
                        ("learned", pa.list_(pa.int32()))])


def format_conversations(rows: DataFrame, tokenizer_file: str, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learn: tuple[str, ...] = ("assistant",),
                         template: ChatTemplate = ChatTemplate(), piece_turns: int = PIECE_TURNS,
                         piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Token ids of each conversation: key, ``block``, ``part``, ``n_turns``, ``ids`` and ``learned``.

    The turns of a conversation are rendered into one text, which is encoded once;
    ``learned`` holds the bounds (start, end, start, end, ...) in ``ids`` of the texts whose
    role is in ``learn``.  A conversation is one row, unless its turn numbers reach
    ``piece_turns`` or its text ``piece_chars``: then its rows in order of block and part follow on
    one another.  As marks are tokens of their own, the ids are the same as if it had been
    encoded in one go, and no task has to hold more than a piece.

    Turns are in order of their number, then role, then text; a null number comes first,
    null roles and texts count as empty, repeated rows are repeated turns, and rows with a
    null key form a conversation of their own.  An empty table gives no rows.
    """
    ship_package(rows.sparkSession)
    of = [F.col(quoted(c)) for c in (key, turn, role, text)]
    turns = rows.select(of[0].alias("key"), F.coalesce(F.floor(of[1] / piece_turns), F.lit(-1)).cast("long").alias("block"),
                        of[1].alias("turn"), F.coalesce(of[2], F.lit("")).alias("role"), F.coalesce(of[3], F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_file, template)
        ready: list[tuple] = []
        for piece in _pieces(batches, piece_chars):
            ready.append(piece)
            if sum(p[3] for p in ready) >= TOGETHER:
                yield encoded(tokenizer, ready)
                ready = []
        if ready:
            yield encoded(tokenizer, ready)

    def encoded(tokenizer: Tokenizer, pieces: list[tuple]) -> pa.RecordBatch:
        rendered = [template.render(turns) for *_, turns in pieces]
        ids, learned = [], []
        for found, (_, spans), (*_, turns) in zip(
                tokenizer.encode_batch([r[0] for r in rendered], add_special_tokens=False), rendered, pieces, strict=True):
            ids.append(found.ids)
            taught = [s for s, (who, _) in zip(spans, turns, strict=True) if who in learn]
            learned.append(token_spans(taught, found.offsets))
        keys, blocks, parts = zip(*(p[:3] for p in pieces), strict=True)
        columns = [blocks, parts, [len(p[-1]) for p in pieces], ids, learned]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, key_type), *(pa.array(c, f.type) for c, f in zip(columns, _FORMATTED, strict=True))],
            names=[key, *_FORMATTED.names])

    key_type = to_arrow_type(turns.schema["key"].dataType)
    schema = f"{quoted(key)} {dict(turns.dtypes)['key']}, block long, part long, n_turns long, ids array<int>, learned array<int>"
    return turns.repartition("key", "block").sortWithinPartitions("key", "block", "turn", "role", "text").mapInArrow(run, schema)


def _pieces(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple]:
    """(key, block, part, characters, turns) for each run of rows with one key and block, cut where it grows too long."""
    now, part, size, turns = None, 0, 0, []
    for batch in by_size(batches, 4):
        for key, block, _, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if turns and (now != (key, block) or size + len(text) > most):
                yield *now, part, size, turns
                part, size, turns = part + 1, 0, []
            if now != (key, block):
                now, part = (key, block), 0
            turns.append((role, text))
            size += len(role) + len(text) + 24
    if turns:
        yield *now, part, size, turns


def read_conversations(formatted: DataFrame, tokenizer_file: str, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What the formatted conversations hold, one row for each, found by decoding their ids.

    Key, ``n_turns``, ``turns_sha256`` (of role, line break, text and line break of every
    turn), ``loss_chars`` and ``loss_sha256`` (of the texts to learn from, one after
    another), ``formatted_chars`` and ``n_tokens``.  The pieces of a conversation are read
    in order, one at a time, so that its length doesn't matter.
    """
    ship_package(formatted.sparkSession)
    key = formatted.columns[0]
    names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = token_bytes(chat_tokenizer(tokenizer_file, template), template.marks).__getitem__
        done: list[tuple] = []
        now = None
        for batch in batches:
            for owner, ids, learned in zip(*(batch.column(i).to_pylist() for i in (0, 4, 5)), strict=True):
                if now is None or now.owner != owner:
                    done += [now.row()] if now else []
                    now = _Digest(owner)
                pieces = [*map(of, ids)]
                whole = b"".join(pieces).decode()
                taught = [template.unescape(b"".join(pieces[a:b]).decode()) for a, b in zip(learned[::2], learned[1::2], strict=True)]
                now.add(template.parse(whole), taught, len(whole), len(ids))
            if len(done) >= 1000:
                yield table(done)
                done = []
        if now:
            yield table([*done, now.row()])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    key_type = to_arrow_type(formatted.schema[key].dataType)
    schema = (f"{quoted(key)} {dict(formatted.dtypes)[key]}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, n_tokens long")
    return formatted.repartition(quoted(key)).sortWithinPartitions(quoted(key), "block", "part").mapInArrow(run, schema)


class _Digest:
    """Counts and digests of one conversation, fed piece by piece."""

    def __init__(self, owner: int | str | None):
        self.owner = owner
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.tokens = 0

    def add(self, turns: list[tuple[str, str]], taught: list[str], chars: int, tokens: int) -> None:
        self.turns.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        self.loss.update("".join(taught).encode())
        self.n_turns += len(turns)
        self.loss_chars += sum(map(len, taught))
        self.chars += chars
        self.tokens += tokens

    def row(self) -> tuple:
        return (self.owner, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.tokens)
