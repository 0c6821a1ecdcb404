"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns find the well-formed ones. A character model (``tagger``) adds
those in forms that the patterns don't know, such as phone numbers without a
country code. It learns from the pattern matches in a bounded sample of texts,
some of them rewritten into such forms.

The model reads overlapping windows of a text. A window is read only if it has a
digit or an at sign, since no kind does without. A span cut off by its window's
edge is left to the neighbouring window; among spans that overlap, those are kept
that together lie furthest from the edges of their windows. Added spans must have
the least that their kind needs (an at sign, four numbers, enough digits, a card's check digit) and
never overlap with those of the patterns.

Offsets count code points; ends are exclusive. Null and empty texts hold nothing.
Rows with the same doc_id are looked at one by one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm import tagger

KINDS = ("email", "ip", "card", "phone")
#: Most texts that the model learns from.
SAMPLE_TEXTS = 3_000
WINDOW = 96
STRIDE = 48

Span = tuple[int, int, str]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLTALE = re.compile(r"[0-9@]")

#: Characters that the model tells apart; letters, digits and all others form three more groups.
_SYMBOLS = " \n@.-+()_%=\"',:;/"
_LETTER, _DIGIT, _OTHER = (len(_SYMBOLS) + k for k in range(3))
_TABLE = np.full(128, _OTHER, np.uint8)
for _c in range(128):
    _TABLE[_c] = _DIGIT if chr(_c).isdigit() else _LETTER if chr(_c).isalpha() else _OTHER
for _i, _s in enumerate(_SYMBOLS):
    _TABLE[ord(_s)] = _i


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def well_formed(text: str) -> list[Span]:
    """(start, end, kind) of all pattern matches, leftmost and without overlaps within a kind."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        # The address starts where the run of its characters before the at sign does.
        name = text[end:at]
        start = end + len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            spans.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, _TABLE[np.minimum(codes, 127)], _LETTER).astype(np.uint8)


def _windows(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an at sign."""
    starts = set()
    for m in _TELLTALE.finditer(text):
        k = m.start() // STRIDE
        starts |= {k * STRIDE, max(k - 1, 0) * STRIDE}
    return sorted(starts)


def _cut(symbols: np.ndarray, starts: list[int], fill: int) -> np.ndarray:
    """Windows as columns, padded beyond the end."""
    padded = np.concatenate([symbols, np.full(WINDOW, fill, symbols.dtype)])
    return padded[np.array(starts)[None, :] + np.arange(WINDOW)[:, None]]


def _rewritten(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with phone numbers stripped of their country codes."""
    parts, out, end = [], [], 0
    for start, stop, kind in spans:
        if start < end:
            continue
        parts.append(text[end:start])
        body = re.sub(r"^\+[0-9]+[ .-]?", "", text[start:stop]) if kind == "phone" else text[start:stop]
        at = sum(map(len, parts))
        parts.append(body)
        out.append((at, at + len(body), kind))
        end = stop
    return "".join([*parts, text[end:]]), out


def learn(texts: list[str], steps: int = 300) -> tagger.Weights:
    """Fit the model to the pattern matches in ``texts``, as they are and rewritten."""
    windows, truths = [np.zeros((WINDOW, 0), np.uint8)], [np.zeros((WINDOW, 0), np.uint8)]
    for text in texts:
        found = well_formed(text)
        for own, spans in ((text, found), _rewritten(text, found)):
            starts = _windows(own)
            if starts:
                tags = np.zeros(len(own), np.uint8)
                for start, end, kind in spans:
                    tags[start:end] = KINDS.index(kind) + 1
                windows.append(_cut(_symbols(own), starts, _OTHER))
                truths.append(_cut(tags, starts, 0))
    return tagger.train(np.concatenate(windows, 1), np.concatenate(truths, 1),
                        _OTHER + 1, len(KINDS) + 1, steps=steps)


def _plausible(text: str, kind: str) -> bool:
    digits = _digits(text)
    return {"email": 0 < text.find("@") < len(text) - 3, "ip": len(re.findall(r"[0-9]+", text)) == 4,
            "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 7 <= len(digits) <= 15}[kind]


def reconcile(spans: list[tuple[int, int, str, int]]) -> list[Span]:
    """Of (start, end, kind, weight) those without overlaps that weigh most together."""
    spans = sorted(set(spans), key=lambda s: (s[1], s[0], s[2]))
    ends, best = [s[1] for s in spans], [(0, ())]
    for i, (start, end, kind, weight) in enumerate(spans):
        before = best[bisect_right(ends, start, 0, i)]
        best.append(max(best[-1], (before[0] + weight, ((start, end, kind), before[1])),
                        key=lambda b: b[0]))
    out, chain = [], best[-1][1]
    while chain:
        span, chain = chain
        out.append(span)
    return out[::-1]


def model_spans(texts: list[str], weights: tagger.Weights) -> list[list[Span]]:
    """The spans that the model sees in each text."""
    places, windows = [], []
    for i, text in enumerate(texts):
        if starts := _windows(text):
            places += [(i, s) for s in starts]
            windows.append(_cut(_symbols(text), starts, _OTHER))
    found: list[list] = [[] for _ in texts]
    if windows:
        symbols = np.concatenate(windows, 1)
        tags = np.concatenate([tagger.decode(weights, symbols[:, k:k + 512])
                               for k in range(0, symbols.shape[1], 512)], 1)
        for column in np.flatnonzero(tags.any(0)):
            i, offset = places[column]
            own = tags[:, column]
            cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), WINDOW]
            for a, b in zip(cuts, cuts[1:]):
                whole = (a > 0 or offset == 0) and (b < WINDOW or offset + b >= len(texts[i]))
                end = min(offset + b, len(texts[i]))
                if own[a] and whole and offset + a < end:
                    kind = KINDS[own[a] - 1]
                    if _plausible(texts[i][offset + a:end], kind):
                        found[i].append((offset + a, end, kind, 1 + min(a, WINDOW - b)))
    return [reconcile(f) for f in found]


def find_personal_data(docs: DataFrame, weights: tagger.Weights) -> DataFrame:
    """doc_id, base (the patterns' spans) and added (the model's), as text ``kind:start:end,...``.

    n_email, n_ip, n_card and n_phone count the patterns' spans.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                texts = [t or "" for t in part["text"].to_pylist()]
                base = [well_formed(t) if _TELLTALE.search(t) else [] for t in texts]
                spans = []
                for own, more in zip(base, model_spans(texts, weights)):
                    free = [s for s in more if not any(s[0] < b[1] and b[0] < s[1] for b in own)]
                    spans.append(sorted(own + free, key=lambda s: (s[0], KINDS.index(s[2]))))
                counts = [pa.array([sum(s[2] == kind for s in own) for own in base], pa.int64())
                          for kind in KINDS]
                written = [pa.array([",".join(f"{s[2]}:{s[0]}:{s[1]}" for s in own) for own in group])
                           for group in (base, spans)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *counts, *written], names=[
                    "doc_id", *(f"n_{kind}" for kind in KINDS), "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
              "base string, spans string")


def sample_texts(docs: DataFrame, n: int = SAMPLE_TEXTS, chars: int = 2_000) -> list[str]:
    """Up to ``n`` seeded random texts with a digit or an at sign, each from there on, at most ``chars`` long."""
    start = F.greatest(F.regexp_instr("text", F.lit("[0-9@]")) - WINDOW, F.lit(1))
    rows = (docs.where(F.col("text").rlike("[0-9@]"))
            .select(F.substring("text", start, F.lit(chars)).alias("text"), "doc_id")
            .orderBy(F.xxhash64(F.lit(11), "doc_id"), "text").limit(n).collect())
    return [r.text for r in rows]


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document; base_sha256 is the digest of the patterns' spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_personal_data(docs, learn(sample_texts(docs)))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base", 256).alias("base_sha256"), "spans")
