"""Document quality: two fixed limits, then boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm import boosting
from churnscope.llm.windows import IS_SPACE, Words, chunks, covered, mix

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Further counts that only the trees use.
MORE = ["n_capitals", "n_digits", "n_stops", "n_lines", "n_distinct_words"]
#: The score may only fall as these shares grow.
FEATURES = {"symbols": -1, "duplicate lines": -1, "repeated words": -1, "capitals": 0, "digits": 0, "sentence ends": 0, "words": 0, "word length": 0, "line length": 0, "distinct words": 0}


def _is_one_of(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def text_counts(texts: list[bytes]) -> np.ndarray:
    """COUNTS and MORE of every text, one row each."""
    words = Words(texts)
    edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)])[:-1]

    def total(marked: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marked, edges, dtype=np.int64)

    out = np.zeros((len(texts), len(COUNTS) + len(MORE)), np.int64)
    data = words.data
    out[:, 0] = words.counts
    out[:, 1] = total(((data & 0xC0) != 0x80) & ~IS_SPACE[data])
    out[:, 2] = total(_is_one_of(SYMBOLS)[data])
    for i, text in enumerate(texts):
        lines = [x for x in text.split(b"\n") if x and not x.isspace()]
        out[i, 3], out[i, 8] = len(lines) - len(set(lines)), len(lines)
    starts = words.window_starts(REPEAT_WINDOW)
    marks = mix(words.window_hashes(starts, REPEAT_WINDOW) + mix(words.text[starts].astype(np.uint64)))
    again = _repeated(marks)[0]
    gone = covered(len(words.starts), starts[again], REPEAT_WINDOW)
    out[:, 4] = np.bincount(words.text[gone], minlength=len(texts))
    out[:, 5] = total((data >= 0x41) & (data <= 0x5A))
    out[:, 6] = total((data >= 0x30) & (data <= 0x39))
    out[:, 7] = total(_is_one_of(b".!?")[data])
    first = _repeated(mix(words.hashes() + mix(words.text.astype(np.uint64))))[1]
    out[:, 9] = np.bincount(words.text[first], minlength=len(texts))
    return out


def _repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more, and one place of each distinct hash."""
    order = np.argsort(hashes)
    new = np.ones(len(order), bool)
    new[1:] = np.diff(hashes[order]) != 0
    last = np.ones(len(order), bool)
    last[:-1] = new[1:]
    return order[~(new & last)], order[new]


def features(counts: np.ndarray) -> np.ndarray:
    """The columns of FEATURES from text counts."""
    words, chars, symbols, dup_lines, repeated, capitals, digits, stops, lines, distinct = counts.T.astype(float)
    some, letters, rows = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([symbols / letters, dup_lines / rows, repeated / some, capitals / letters, digits / letters, stops / some, np.log1p(words), chars / some, words / rows, distinct / some], 1)


def _counts(texts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(COUNTS) + len(MORE)), np.int64), *(text_counts(texts[a:b]) for a, b in chunks(texts))])


def with_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, counts) of every document; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = _counts(texts)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * 10), pa.array(found.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch["id"], lists], ["id", "counts"])

    return rows.mapInArrow(count, f"id {docs.schema[id_col].dataType.simpleString()}, counts array<long>")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = 20_000) -> boosting.Forest:
    """Fit the trees to at most `max_rows` labelled documents, chosen by a hash of their id.

    The bound keeps the fit to a few megabytes on one machine; rows without id
    or label are left out.  Without labels every document scores one half.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    some = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    found = with_counts(some, id_col, text_col).join(F.broadcast(chosen), F.col("id") == F.col(id_col)).select("counts", "label").toArrow()
    counts = np.array(found["counts"].to_pylist(), np.int64).reshape(-1, len(COUNTS) + len(MORE))
    return boosting.fit(features(counts), found["label"].to_numpy().astype(float), np.array([*FEATURES.values()]))


def _failed(counts: np.ndarray) -> np.ndarray:
    """Texts that fail the base limits."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])


def judge(docs: DataFrame, forest: boosting.Forest, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Verdict on every document: (id_col, COUNTS..., base_failed, score, kept).

    A document fails the base limits with fewer than 20 words, or with over 30 %
    of its words in runs of eight that the text repeats.  Others are kept if the
    trees give them at least `threshold`.  An empty or null text has no words and
    fails.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array(batch["counts"].to_pylist(), np.int64).reshape(-1, len(COUNTS) + len(MORE))
            failed, found = _failed(counts), forest.probability(features(counts))
            columns = [batch["id"], *(pa.array(c) for c in counts.T[: len(COUNTS)]), pa.array(failed), pa.array(found), pa.array(~failed & (found >= threshold))]
            yield pa.RecordBatch.from_arrays(columns, [id_col, *COUNTS, "base_failed", "score", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {kind}", *(f"{c} long" for c in COUNTS), "base_failed boolean, score double, kept boolean"])
    return with_counts(docs, id_col, text_col).mapInArrow(score, schema)


def keep_good(docs: DataFrame, forest: boosting.Forest, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows whose text `judge` would keep, all columns as they were."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counts([t or b"" for t in batch[text_col].cast(pa.binary()).to_pylist()])
            yield batch.filter(pa.array(~_failed(counts) & (forest.probability(features(counts)) >= threshold)))

    return docs.mapInArrow(keep, docs.schema)
