"""Secrets in texts: known forms, and strings that look random and unlike the other text of the table."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlens.llm.batches import by_size, numbered, quoted, typed
from sectorlens.sources.shipping import ship_package
from sectorlens.sources.store import materialize

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# Encodings by alphabet, the narrowest first; a string is taken to be in the first that has all its characters.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
# Share of false discoveries allowed in each length band.
FALSE_SHARE = 0.001
# Long strings that uniform draws would match at least this often don't count as ordinary text.
RANDOM_CHANCE = 0.01
_STEPS = 4  # of evidence per factor of ten
_MOST = 300  # factors of ten

# Symbols of ordinary text without regard to case; all others share the last number.
_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789+/_-"
_N = len(_SYMBOLS)
_NUMBERS = np.full(256, _N)
for _i, _c in enumerate(_SYMBOLS):
    _NUMBERS[[ord(_c), ord(_c.upper())]] = _i
_CLASSES = np.repeat([0, 1, 2], [26, 10, 4])


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments, access keys and hexadecimal strings, in code points."""
    spans, lower = [], text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _encoding(body: str) -> str | None:
    return next((a for a in ENCODINGS.values() if set(body) <= set(a)), None)


def random_chance(string: str) -> float:
    """How often uniform draws from the string's inferred alphabet would look as uneven as it does.

    Tests the symbol counts (chi-squared), the runs above and below the middle of the
    alphabet (Wald-Wolfowitz) and the correlation between neighbours; the smallest of the
    three chances is corrected for being the smallest.
    """
    body = string.rstrip("=")
    alphabet = _encoding(body)
    if alphabet is None:
        return 0.0
    n, size = len(body), len(alphabet)
    values = np.array([alphabet.index(c) for c in body], float)
    counts = np.bincount(values.astype(int), minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    # Wilson-Hilferty: the cube root of chi-squared over its freedom is nearly normal.
    free = size - 1
    uneven = ((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))
    above = values >= size / 2
    high, low = int(above.sum()), n - int(above.sum())
    if not high or not low:
        return 0.0
    mean = 2 * high * low / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = (1 + int((above[1:] != above[:-1]).sum()) - mean) / spread
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred ** 2).sum()) * math.sqrt(n)
    least = min(0.5 * math.erfc(uneven / math.sqrt(2)), *(math.erfc(abs(z) / math.sqrt(2)) for z in (runs, serial)))
    return -math.expm1(3 * math.log1p(-least)) if least < 1 else 1.0


def count_neighbours(text: str) -> np.ndarray:
    """How often each symbol follows each other one, in all text and in long strings, and how often letters there change case.

    Long strings that look random are left out, so that secrets don't count as ordinary.
    """
    long: list[str] = []

    def sort_out(m: re.Match[str]) -> str:
        if random_chance(m.group()) >= RANDOM_CHANCE:
            return " "
        long.append(m.group())
        return m.group()

    def pairs(part: str) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(part.encode(), np.uint8)
        numbers = _NUMBERS[raw]
        letters = (numbers[:-1] < 26) & (numbers[1:] < 26)
        changed = int((letters & ((raw[:-1] ^ raw[1:]) & 32 > 0)).sum())
        return (np.bincount(numbers[:-1] * (_N + 1) + numbers[1:], minlength=(_N + 1) ** 2),
                np.array([int(letters.sum()) - changed, changed]))

    everywhere = pairs(_CANDIDATE.sub(sort_out, text))[0]
    return np.concatenate([everywhere, *pairs(" ".join(long))])


@dataclass(frozen=True)
class Ordinary:
    """log10 of the chances of the next symbol, and of keeping and changing case, in ordinary long strings."""

    following: np.ndarray
    case: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Ordinary:
        """From the sums of ``count_neighbours``.

        What the long strings lack is filled in from all text, and what that lacks by a plain
        assumption: nine of ten neighbours are of one class (letters, digits, marks), and four
        of five letters keep the case.  The assumption keeps a twentieth of the weight, as
        names and numbers mix classes more often than prose does.
        """
        same = _CLASSES[:, None] == _CLASSES
        plain = np.where(same, 0.9 / same.sum(1, keepdims=True), 0.1 / (~same).sum(1, keepdims=True))

        def blend(seen: np.ndarray, assumed: np.ndarray, plain: np.ndarray) -> np.ndarray:
            return 0.95 * (seen + 100 * assumed) / (seen.sum(-1, keepdims=True) + 100) + 0.05 * plain

        text, long = counts[:-2].reshape(2, _N + 1, _N + 1)[:, :_N, :_N]
        case = np.array([0.8, 0.2])
        return cls(np.log10(blend(long, blend(text, plain, plain), plain)), np.log10(blend(counts[-2:], case, case)))


def evidence(string: str, ordinary: Ordinary) -> float:
    """log10 of how much likelier the string is as a random one than as ordinary text.

    Random strings are uniform draws from any of the encodings, weighted by the chance that
    the randomness tests give.  As a ratio of likelihoods, it exceeds x in ordinary text with
    a chance of 10 ** -x at most.
    """
    body = string.rstrip("=")
    alphabet, chance = _encoding(body), random_chance(string)
    if alphabet is None or not chance:
        return 0.0
    raw = np.frombuffer(body.encode(), np.uint8)
    numbers = _NUMBERS[raw]
    before, after = numbers[:-1], numbers[1:]
    changed = ((raw[:-1] ^ raw[1:]) & 32 > 0).astype(int)
    # A letter after a digit or mark is as likely in either case.
    case = np.where(after < 26, np.where(before < 26, ordinary.case[changed], math.log10(0.5)), 0)
    ratio = -len(after) * math.log10(len(alphabet)) - float((ordinary.following[before, after] + case).sum())
    return min(max(ratio + math.log10(2 * chance / len(ENCODINGS)), 0.0), _MOST)


def _candidates(text: str, known: list[tuple[int, int, int]], ordinary: Ordinary) -> list[tuple[int, int, int, int]]:
    """(start, end, length band, evidence in steps) of long strings outside known spans."""
    found, at, covered = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        # Both lists run in order of their starts: no known span so far reaches beyond ``covered``.
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][2])
            at += 1
        if covered <= m.start():
            found.append((m.start(), m.end(), len(m.group()).bit_length(), int(_STEPS * evidence(m.group(), ordinary))))
    return found


_CANDIDATE_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("band", pa.int64()), ("steps", pa.int64())]))
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]))


def ordinary_text(docs: DataFrame, text: str = "text") -> Ordinary:
    """What ordinary text looks like in this table; each task sends one small table of counts at most."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_neighbours("")
        for batch in by_size(batches, 0):
            counts += count_neighbours("\n".join(t for t in batch.column(0).to_pylist() if t))
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts[places])], names=["place", "n"])

    counts = count_neighbours("")
    for row in docs.select(text).mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[row["place"]] = row["n"]
    return Ordinary.of(counts)


def _scan(texts: DataFrame) -> DataFrame:
    """All columns of ``texts`` but the last, which holds the text, with the arrays ``known`` and ``candidates``."""
    *columns, text = texts.columns
    ordinary = ordinary_text(texts, text)
    at = len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, at):
            texts = [t or "" for t in batch.column(at).to_pylist()]
            known = [known_spans(t) for t in texts]
            found = [_candidates(t, k, ordinary) for t, k in zip(texts, known, strict=True)]
            names = [f.name for f in _CANDIDATE_TYPE.value_type]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at],
                 pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in k] for k in known], _SPAN_TYPE),
                 pa.array([[dict(zip(names, c, strict=True)) for c in f] for f in found], _CANDIDATE_TYPE)],
                names=[*columns, "known", "candidates"])

    schema = ", ".join([*typed(texts)[:at], "known array<struct<start:long,kind:long,end:long>>",
                        "candidates array<struct<start:long,end:long,band:long,steps:long>>"])
    return texts.mapInArrow(run, schema)


def discovery_limits(scanned: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """By length band, the steps of evidence that keep the share of false discoveries small.

    Benjamini-Hochberg over all strings of a band: the weakest evidence at which ordinary
    strings would make up ``false_share`` of those found at most.  The strings are first
    counted by band and step; that table has 31 x 1201 rows at most, whatever the input.
    """
    counts = scanned.select(F.explode("candidates").alias("c")).groupBy("c.band", "c.steps").agg(F.count("*").alias("n"))
    bands: dict[int, list[tuple[int, int]]] = {}
    for row in counts.collect():
        bands.setdefault(row["band"], []).append((row["steps"], row["n"]))
    limits = {}
    for band, own in bands.items():
        total, found = sum(n for _, n in own), 0
        for steps, n in sorted(own, reverse=True):
            found += n
            if total * 10 ** (-steps / _STEPS) <= false_share * found:
                limits[band] = steps
    return limits


def secret_spans(docs: DataFrame, columns: list[str], text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """``columns`` of ``docs`` with ``spans``, an array of (start, kind, end) in order; ``kind`` indexes KINDS.

    Positions count code points and ends are exclusive.  Null and empty texts have no
    spans.  Rows are scanned one by one and whole, so repeated rows and null ids need no
    care; only the evidence and limits for random strings depend on the rest of the table.
    An empty table gives no rows.  A column of ``docs`` that is itself named ``spans`` is left out.
    """
    columns = [c for c in columns if c != "spans"]
    texts = numbered(docs.select(*(F.col(quoted(c)) for c in [*columns, text])))
    scanned = materialize(_scan(texts), "secret_candidates")
    limits = [F.lit(x) for pair in discovery_limits(scanned, false_share).items() for x in pair]
    least = F.create_map(*limits) if limits else F.lit(None).cast("map<int,int>")
    found = F.filter("candidates", lambda c: c["steps"] >= F.try_element_at(least, c["band"].cast("int")))
    added = F.transform(found, lambda c: F.struct(c["start"].alias("start"), F.lit(3).cast("long").alias("kind"), c["end"].alias("end")))
    return scanned.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(columns)),
                          F.array_sort(F.concat("known", added)).alias("spans"))


def mask_text(text: str, spans: list[dict], mark: str) -> str:
    """``text`` with each stretch covered by spans replaced by ``mark``."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]", false_share: float = FALSE_SHARE) -> DataFrame:
    """All rows and columns of ``docs``, with ``mark`` in place of every secret found.

    Null and empty texts stay as they are; repeated rows are masked alike; an empty table
    gives an empty one.  Columns may have any names.
    """
    names = docs.columns
    plain = numbered(docs)
    at = names.index(text)
    found = secret_spans(plain, plain.columns, f"c{at}", false_share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, at):
            spans = batch.column(len(names)).to_pylist()
            texts = [mask_text(t, s, mark) if s else t for t, s in zip(batch.column(at).to_pylist(), spans, strict=True)]
            arrays = batch.columns[:len(names)]
            arrays[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return found.mapInArrow(run, docs.schema)
