"""Byte-pair encoding and decoding of whole texts, long ones by tree concatenation.

Made for tokenizers that drop white space and mark the end of a word in the
vocabulary, so that white space always ends a token.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sectorlens.llm.batches import by_size, numbered, quoted, texts_of, typed
from sectorlens.sources.shipping import ship_package

# Texts of more bytes than this are encoded in halves of halves.
LEAF_BYTES = 1 << 14
# First reach of the window on either side of a join, in bytes.
WINDOW_BYTES = 64
# Tokens that a window must share with the text beside it.
AGREEING = 2
# Words whose tokens are remembered in a Python worker, and the longest of them.
REMEMBERED, LONGEST = 500_000, 64
_SPACE = b" \t\n\r\x0b\x0c"


class Encoder:
    """Encodes UTF-8 texts with one tokenizer file, remembering the tokens of words it has met."""

    def __init__(self, tokenizer_file: str, leaf_bytes: int = LEAF_BYTES):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        spec["truncation"] = spec["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        # For words that are lower-case letters already: no normalising, no splitting but at spaces.
        spec |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "WhitespaceSplit"},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
        self.plain = Tokenizer.from_str(json.dumps(spec))
        size = 1 + max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.strings = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        suffix = spec["model"]["end_of_word_suffix"]
        self.ends_word = np.array([s.endswith(suffix) for s in self.strings])
        self.width = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.leaf_bytes = leaf_bytes
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.tokens, self.starts, self.counts = (np.zeros(1 << 20, t) for t in (self.width, np.int64, np.int32))
        self.used = 0

    # Words -----------------------------------------------------------------

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, the simple ones in one go, and add them to the table."""
        simple, texts, parts, other = [], [], [], []
        for word in words:
            text = word.decode()
            core, mark = (text[:-1], f" {text[-1]}") if text[-1] in ".," else (text, "")
            core = core.lower()
            # Letters that normalising can only lower-case, with one mark after them at most.
            if core.isalpha() and max(core) < "ɐ":
                simple.append(word)
                texts.append(core + mark)
                parts.append(1 + bool(mark))
            else:
                other.append(word)
        if simple:
            lines = [" ".join(texts[i:i + 500]) for i in range(0, len(texts), 500)]
            found = self.plain.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, self.width) for e in found])
            self._remember(simple, ids, (np.flatnonzero(self.ends_word[ids]) + 1)[np.cumsum(parts) - 1])
        if other:
            found = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)]
            self._remember(other, np.array([i for ids in found for i in ids], self.width), np.cumsum([*map(len, found)]))

    def _remember(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        at = len(self.known)
        self.tokens = _room(self.tokens, self.used + len(ids))
        self.starts, self.counts = _room(self.starts, at + len(words)), _room(self.counts, at + len(words))
        starts = np.concatenate([[0], ends[:-1]])
        self.tokens[self.used:self.used + len(ids)] = ids
        self.starts[at:at + len(words)] = self.used + starts
        self.counts[at:at + len(words)] = ends - starts
        self.known.update(zip(words, range(at, at + len(words)), strict=True))
        self.used += len(ids)

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Tokens of each piece, as if it were a text of its own."""
        # Upper and lower case have the same tokens, but for the names of special tokens.
        split = [(p if b"<|" in p else p.lower()).split() for p in pieces]
        words = [w for ws in split for w in ws]
        if len(self.known) > REMEMBERED:
            self._forget()
        at = list(map(self.known.get, words))
        if None in at:
            new = [i for i, k in enumerate(at) if k is None]
            self._learn(list({words[i]: None for i in new}))
            for i in new:
                at[i] = self.known[words[i]]
        at = np.array(at, np.int64)
        counts = self.counts[at].astype(np.int64)
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.tokens[np.repeat(self.starts[at] - ends + counts, counts) + np.arange(total)]
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *map(len, split)])]
        return [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]

    # Trees -----------------------------------------------------------------

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Tokens of each whole text.

        A long text is halved until its pieces are short, wherever the cuts fall.  All
        pieces are encoded side by side; then neighbours are joined, pair by pair, up
        to the whole text.
        """
        cuts = [self._cuts(t) for t in texts]
        found = iter(self.encode_pieces([t[a:b] for t, c in zip(texts, cuts, strict=True)
                                         for a, b in zip(c, c[1:], strict=False)]))
        out = []
        for text, c in zip(texts, cuts, strict=True):
            nodes = [(a, b, next(found)) for a, b in zip(c, c[1:], strict=False)]
            while len(nodes) > 1:
                pairs = zip(nodes[::2], nodes[1::2], strict=False)
                nodes = [self._join(text, x, y) for x, y in pairs] + nodes[len(nodes) // 2 * 2:]
            out.append(nodes[0][2])
        return out

    def _cuts(self, text: bytes) -> list[int]:
        pieces = 1
        while len(text) > pieces * self.leaf_bytes:
            pieces *= 2
        return [0, *(_character_start(text, len(text) * i // pieces) for i in range(1, pieces)), len(text)]

    def _join(self, text: bytes, left: tuple, right: tuple) -> tuple[int, int, np.ndarray]:
        """Encode a growing window around the cut until the text on both sides agrees with it.

        The window's own edges can be wrong, and so can the pieces' edges at the cut.
        Where the window, its half and the piece beside it share tokens, neither edge
        reaches, and the window can take over there.
        """
        (start, cut, before), (_, stop, after) = left, right
        reach = WINDOW_BYTES
        while True:
            a = start if cut - reach <= start else _character_start(text, cut - reach)
            b = stop if cut + reach >= stop else _character_start(text, cut + reach)
            half, other, whole = self._window(text[a:cut]), self._window(text[cut:b]), self._window(text[a:b])
            if a == start and b == stop:
                return start, stop, whole
            head = 0 if a == start else _overlap(before, half, whole)
            tail = 0 if b == stop else _overlap(after[::-1], other[::-1], whole[::-1])
            if head is not None and tail is not None:
                kept, skipped = head or (0, 0), tail or (0, 0)
                return start, stop, np.concatenate([before[:kept[0]], whole[kept[1]:len(whole) - skipped[1]],
                                                    after[len(after) - skipped[0]:]])
            reach *= 2

    def _window(self, piece: bytes) -> np.ndarray:
        if len(piece) <= 4 * WINDOW_BYTES or max(map(len, piece.split()), default=0) <= LONGEST:
            return self.encode_pieces([piece])[0]
        return np.array(self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids, self.width)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, or a longer copy with room for ``size`` entries."""
    if size <= len(array):
        return array
    longer = np.zeros(2 * size, array.dtype)
    longer[:len(array)] = array
    return longer


def _character_start(text: bytes, at: int) -> int:
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _equal_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _overlap(piece: np.ndarray, half: np.ndarray, whole: np.ndarray) -> tuple[int, int] | None:
    """How many tokens of ``piece`` and ``whole`` lie before the point where the window takes over.

    ``half`` covers the end of the piece and the start of the window: its last tokens are
    the piece's, its first the window's.  Null while the two stretches don't overlap.
    """
    first = len(half) - _equal_start(piece[::-1], half[::-1])
    shared = _equal_start(half, whole)
    if shared - first < AGREEING:
        return None
    return len(piece) - len(half) + shared, shared


_ENCODERS: dict[tuple[str, int], Encoder] = {}


def encoder(tokenizer_file: str, leaf_bytes: int = LEAF_BYTES) -> Encoder:
    """One encoder for each Python worker and tokenizer file."""
    if (key := (tokenizer_file, leaf_bytes)) not in _ENCODERS:
        _ENCODERS[key] = Encoder(tokenizer_file, leaf_bytes)
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", digests: bool = False,
                 leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """``docs`` with the tokens of each whole text instead of the text.

    Adds ``n_tokens`` and ``ids``, an array of token ids without special tokens put
    around the text; with ``digests`` instead ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by spaces) and ``decoded_sha256`` (of the text that the ids decode to).
    Null and empty texts have no tokens, which decode to the empty text.  Rows are
    handled one by one, so repeated rows, null ids and an empty table need no care.
    Input columns that bear the name of an added one are left out.
    """
    ship_package(docs.sparkSession)
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "n_tokens long, ids array<int>"
    new = {part.split()[0] for part in added.split(", ")}
    columns = [c for c in docs.columns if c != text and c not in new]
    at = len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = encoder(tokenizer_file, leaf_bytes)
        decimal = [str(i) for i in range(len(tree.strings))]
        for batch in by_size(batches, at):
            found = tree.encode(texts_of(batch.column(at)))
            out = {"n_tokens": pa.array([len(ids) for ids in found], pa.int64())}
            if digests:
                numbers = (" ".join(map(decimal.__getitem__, ids.tolist())) for ids in found)
                out["ids_sha256"] = pa.array([_sha256(n) for n in numbers], pa.string())
                out["decoded_sha256"] = pa.array([_sha256(tree.decode(ids)) for ids in found], pa.string())
            else:
                out["ids"] = _lists(found)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], *out.values()], names=[*columns, *out])

    kept = docs.select(*(F.col(quoted(c)) for c in columns))
    texts = docs.select(*(F.col(quoted(c)) for c in columns), F.col(quoted(text)).cast("binary"))
    return numbered(texts).mapInArrow(run, ", ".join([*typed(kept), added]))


def _lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
