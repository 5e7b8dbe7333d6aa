"""Secrets in texts: known forms, and strings that look random.

Known forms are key assignments, access keys and long hexadecimal numbers.
Other strings are judged by character models of random strings and one of
ordinary identifiers: a string is a secret if one of the first explains its
characters much better than the last.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
#: Random keys draw all characters alike from one of these: base62 and both kinds of base64, upper-case keys, lower-case keys.
ALPHABETS = [LETTERS[:62] + b"+/_-", LETTERS[:26] + LETTERS[52:62], LETTERS[26:62]]
#: Where a key goes on with another kind of character; words joined in camel case seldom do.
TURN = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
_CODE = np.zeros(256, np.int64)
_CODE[list(LETTERS)] = np.arange(len(LETTERS))


class RandomStrings(NamedTuple):
    """Log-likelihood ratio of each character after each other, random against ordinary, for each kind of random string."""

    ratio: np.ndarray

    def score(self, value: str) -> float:
        """Mean ratio per pair of characters for the kind that fits best; above zero, the value looks random."""
        codes = _CODE[np.frombuffer(value.encode(), np.uint8)]
        return float(self.ratio[:, codes[:-1], codes[1:]].mean(1).max()) if len(codes) > 1 else 0.0


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms, in order; kinds may overlap each other."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _blanked(text: str, known: list[tuple[int, int, int]]) -> str:
    """The text with known secrets turned into line ends, so that all places stay."""
    out, end = [], 0
    for a, _, b in known:
        if b > end:
            out += [text[end : max(a, end)], "\n" * (b - max(a, end))]
            end = b
    return "".join([*out, text[end:]])


def random_secrets(text: str, model: RandomStrings, known: list[tuple[int, int, int]], threshold: float) -> list[tuple[int, int, int]]:
    """Strings outside the known secrets that look random."""
    return [(m.start(), 3, m.end()) for m in CANDIDATE.finditer(_blanked(text, known)) if model.score(m[0]) > threshold]


def _may_be_key(value: str) -> bool:
    """Whether capitals, small letters and digits take turns too often for an identifier."""
    return len(TURN.findall(value)) > 0.25 * (len(value) - 1)


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples that the texts themselves label: (value, is_random).

    Values in known forms are random strings; other strings as long are ordinary
    identifiers, except those that may be keys without a known form: they have no
    label, so that keys are not learned as ordinary.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, random = [], []
            for text in batch["text"].to_pylist():
                known = known_secrets(text)
                secret = [v for a, _, b in known for v in CANDIDATE.findall(text, a, b)]
                other = CANDIDATE.findall(_blanked(text, known))
                values += secret + other
                random += [True] * len(secret) + [None if _may_be_key(v) else False for v in other]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(random, pa.bool_())], ["value", "is_random"])

    return docs.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(find, "value string, is_random boolean")


def train(samples: DataFrame, smooth: float = 5.0) -> RandomStrings:
    """Fit the models to labelled samples (value, is_random).

    Random samples give one model, and each of ALPHABETS another, as texts seldom
    label keys of every kind.

    Spark counts which character follows which, so any number of samples comes
    down to one small table.  Characters outside LETTERS are left out.  A class
    without samples takes all characters as equally rare.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * len(LETTERS) ** 2, np.int64)
        for batch in batches:
            for value, random in zip(batch["value"].to_pylist(), batch["is_random"].to_pylist()):
                codes = _CODE[[b for b in value.encode() if b in LETTERS]]
                counts += np.bincount((int(random) * len(LETTERS) + codes[:-1]) * len(LETTERS) + codes[1:], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["pair", "n"])

    rows = samples.where("value is not null and is_random is not null").select("value", "is_random")
    found = rows.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * len(LETTERS) ** 2)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(2, len(LETTERS), len(LETTERS))
    # pairs that a class lacks fall back to how often it has the second character
    single = 0.99 * counts.sum(1) / np.maximum(counts.sum((1, 2)), 1)[:, None] + 0.01 / len(LETTERS)
    ordinary, random = np.log((counts + smooth * single[:, None]) / (counts.sum(2, keepdims=True) + smooth))
    drawn = [np.isin(list(LETTERS), list(a)) * 0.99 / len(a) + 0.01 / len(LETTERS) for a in ALPHABETS]
    return RandomStrings(np.stack([random, *(np.broadcast_to(np.log(d), random.shape) for d in drawn)]) - ordinary)


def find_secrets(docs: DataFrame, model: RandomStrings, id_col: str = "doc_id", text_col: str = "text", threshold: float = 1.0) -> DataFrame:
    """Secrets of every document: (id_col, secrets), in order of their start.

    `secrets` is a list of (kind, start, end), in characters with the end left
    out.  Strings of 16 characters and more are secrets of kind `random` if their
    mean log-likelihood ratio is over `threshold`.  A null or empty text has none.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch["text"].to_pylist():
                known = known_secrets(text)
                found = sorted(known + random_secrets(text, model, known, threshold))
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(out, span)], [id_col, "secrets"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(find, f"`{id_col}` {kind}, secrets array<struct<kind: string, start: int, end: int>>")


def redact(docs: DataFrame, model: RandomStrings, text_col: str = "text", threshold: float = 1.0, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by `mark`; other columns and texts stay as they are."""

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch[text_col].to_pylist():
                known = known_secrets(text or "")
                end, kept = 0, []
                for a, _, b in sorted(known + random_secrets(text or "", model, known, threshold)):
                    if a >= end:
                        kept += [text[end:a], mark]
                    end = max(end, b)
                out.append("".join([*kept, text[end:]]) if kept else text)
            at = batch.schema.get_field_index(text_col)
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
