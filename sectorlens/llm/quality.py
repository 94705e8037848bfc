"""Quality rules for texts: word and repetition counts, and compression bands."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from sectorlens.llm.batches import by_size, numbered, texts_of
from sectorlens.sources.shipping import ship_package

_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Bands:
    """Limits on compressed size / size, by the length of what is compressed.

    ``limits`` holds (bytes from, least ratio, greatest ratio) in ascending order; text
    shorter than the first entry is not judged.  Prose lies well inside the bands, text
    that repeats a few words falls below them, and encoded or encrypted data, for which
    zstandard saves no more than the unused bits, lies above.  Short text compresses worse,
    so its limits are higher.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (256, 0.30, 0.90), (512, 0.27, 0.80), (1024, 0.25, 0.74), (4096, 0.20, 0.72))
    chunk_bytes: int = 2048
    # Share of the bytes that may be in chunks on one side of the bands.
    chunk_share: float = 0.5
    level: int = 3

    def side(self, size: int, ratio: float) -> int:
        """-1 for repetitive, 1 for incompressible, 0 for text within the bands."""
        for least, low, high in reversed(self.limits):
            if size >= least:
                return -1 if ratio < low else int(ratio > high)
        return 0


@dataclass(frozen=True)
class Rules:
    """``least_words`` and ``most_repeated`` (percent of the words in repeated 3-word windows) are the basic rules."""

    least_words: int = 50
    most_repeated: int = 50
    bands: Bands = field(default_factory=Bands)


def word_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated 3-word windows."""
    words = text.split()
    packed = text.translate(None, _SPACE)
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    characters = len(packed.decode()) if not packed.isascii() else len(packed)
    return (len(words), characters, len(packed) - len(packed.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            _repeated_words(words))


def _repeated_words(words: list[bytes]) -> int:
    n = len(words)
    if n < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    # Number the 2-word windows, then the 3-word ones, so that no product overflows.
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    windows, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)[1:]
    found = counts[windows] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:shift + n - 2] |= found
    return int(covered.sum())


def _divisions(n: int, bands: Bands) -> list[list[int]]:
    """Bounds of chunks that cover ``n`` bytes, counted from the start and from the end.

    Encoded data before or after prose fills whole chunks of one of the two.  A rest too
    short to be judged belongs to the chunk beside it; without a second chunk there is none.
    """
    size, least = bands.chunk_bytes, bands.limits[0][0]
    if n <= size:
        return []
    rest = n % size
    from_start, from_end = [*range(0, n, size), n], [0, *range(rest or size, n, size), n]
    if 0 < rest < least:
        del from_start[-2], from_end[1]
    return [cuts for cuts in (from_start, from_end)[:2 if rest else 1] if len(cuts) > 2]


def compression_side(text: bytes, bands: Bands, compressor: zstandard.ZstdCompressor) -> tuple[int, float | None]:
    """The side of the bands on which a text lies, as a whole or with too many of its bytes, and its whole ratio."""
    if not text:
        return 0, None
    ratio = len(compressor.compress(text)) / len(text)
    if side := bands.side(len(text), ratio):
        return side, ratio
    for cuts in _divisions(len(text), bands):
        outside = {-1: 0, 0: 0, 1: 0}
        for a, b in zip(cuts, cuts[1:], strict=False):
            outside[bands.side(b - a, len(compressor.compress(text[a:b])) / (b - a))] += b - a
        for side in (-1, 1):
            if outside[side] > bands.chunk_share * len(text):
                return side, ratio
    return 0, ratio


def judge(texts: list[bytes], rules: Rules) -> dict[str, pa.Array]:
    compressor = zstandard.ZstdCompressor(level=rules.bands.level)
    counts = np.array([word_counts(t) for t in texts], np.int64).reshape(-1, len(_COUNTS))
    sides = [compression_side(t, rules.bands, compressor) for t in texts]
    out = {name: pa.array(counts[:, i]) for i, name in enumerate(_COUNTS)}
    n_words, repeated = counts[:, 0], counts[:, -1]
    failed = (n_words < rules.least_words) | (100 * repeated > rules.most_repeated * n_words)
    out["base_failed"] = pa.array(failed)
    out["kept"] = pa.array(~failed & np.array([side == 0 for side, _ in sides], bool))
    out["ratio"] = pa.array([ratio for _, ratio in sides], pa.float64())
    return out


def quality_report(docs: DataFrame, id_col: str = "doc_id", text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """Counts and verdict per row: id, the five word counts, ``base_failed``, ``kept`` and ``ratio``.

    ``kept`` is false where a basic rule fails or the text lies outside the compression
    bands.  Null counts as empty: no words, no ratio, not kept.  Rows are judged one by one,
    so null ids, repeated rows, very long texts and an empty table need no care.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            out = judge(texts_of(batch.column(1)), rules)
            yield pa.RecordBatch.from_arrays([batch.column(0), *out.values()], names=[id_col, *out])

    counts = ", ".join(f"{name} long" for name in _COUNTS)
    schema = f"`{id_col}` {dict(docs.dtypes)[id_col]}, {counts}, base_failed boolean, kept boolean, ratio double"
    return docs.select(id_col, docs[text].cast("binary").alias("text to judge")).mapInArrow(run, schema)


def keep_good_texts(docs: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` whose texts pass the rules, with all their columns.

    Null and empty texts have no words and are dropped; repeated rows are kept or dropped
    alike; an empty table gives an empty one.  Columns may have any names.
    """
    ship_package(docs.sparkSession)
    names = docs.columns
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, at):
            kept = judge(texts_of(pc.cast(batch.column(at), pa.binary())), rules)["kept"]
            yield batch.filter(kept).rename_columns(names)

    return numbered(docs).mapInArrow(run, docs.schema)
