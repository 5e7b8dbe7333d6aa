"""Draw documents that resemble a target: hashed word runs, weighted by how much more common they are there.

The distinct words of a group of texts form an Aho-Corasick dictionary, in which
each carries its CRC-32 and length.  One scan of the texts finds all words; the
CRC of a run of words follows from those of its parts without reading them again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.exchange import give_back_memory
from churnscope.operators.ordered import in_slices, running_sums

#: A to Z become small; digits, small letters and all bytes beyond ASCII stay; the rest parts words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Texts are scanned together up to about so many bytes.
_BLOCK = 1 << 20


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and length of every word of all texts in order, and how many words each text has."""
    spaced = b"".join(b" " + t.translate(_FOLD) + b" " for t in texts)
    found = sorted(set(spaced.split()))
    if not found:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(found):
        dictionary.add_word(f" {word.decode('latin-1')} ", i)  # one character for each byte
    dictionary.make_automaton()
    hits = np.fromiter(chain.from_iterable(dictionary.iter(spaced.decode("latin-1"))), np.int64).reshape(-1, 2)
    crcs, lengths = np.array([zlib.crc32(w) for w in found], np.uint32), np.array([len(w) for w in found])
    ends = np.cumsum([len(t) + 2 for t in texts])
    return crcs[hits[:, 1]], lengths[hits[:, 1]], np.diff(np.searchsorted(hits[:, 0], ends), prepend=0)


def joined(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from those of their parts and the lengths of the right ones."""
    out = right.copy()
    for length in np.unique(lengths):
        own = lengths == length
        zeros = bytes(int(length))
        rest, start = zlib.crc32(zeros), left[own]
        for bit in range(32):
            out[own] ^= np.where(start >> np.uint32(bit) & np.uint32(1), np.uint32(zlib.crc32(zeros, 1 << bit) ^ rest), np.uint32(0))
    return out


def features(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every run of 1 to `longest` words, and how many words each text has."""
    crcs, lengths, n_words = words(texts)
    owner = np.repeat(np.arange(len(texts)), n_words)
    runs, every, owners = crcs, [crcs], [owner]
    for more in range(1, longest):
        runs = joined(runs[:-1], np.full(max(len(runs) - 1, 0), zlib.crc32(b" "), np.uint32), np.ones(max(len(runs) - 1, 0), np.int64))
        runs = joined(runs, crcs[more:], lengths[more:])
        whole = owner[more:] == owner[: len(runs)]
        every.append(runs[whole])
        owners.append(owner[more:][whole])
    return np.concatenate(every).astype(np.int64) % buckets, np.concatenate(owners), n_words


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut into parts of a bounded size, with their texts."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _BLOCK, side="right")))
            part = batch.slice(start, stop - start)
            yield part, part["text"].to_pylist()
            start = stop
    give_back_memory()


def _texts(df: DataFrame, text_col: str, *more: str) -> DataFrame:
    return df.select(*more, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def bucket_counts(df: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for _, texts in _blocks(batches):
            sums += np.bincount(features(texts, longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in _texts(df, text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def draw_like_target(docs: DataFrame, target: DataFrame, share: float = 10, id_col: str = "doc_id", text_col: str = "text",
                     longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw `share` percent of the documents, the more likely the more they resemble the texts of `target`.

    Returns (id_col, n_features, weight, score, rank) of every document.  Features
    are runs of 1 to `longest` words, hashed into `buckets`.  A document's weight
    sums, over its features, 1000 times the logarithm of how much more common the bucket is
    in `target` than in all documents.  With random noise added (Gumbel, fixed by
    seed and id), the highest scores are a draw without replacement by weight.
    Only documents of `least_words` words or more are drawn and counted; `rank`
    is null for the others and those not drawn.  A null text has no words; rows
    that share an id are drawn each for itself.
    """
    own, wanted = bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets)
    s, t = float(own.sum() + buckets), float(wanted.sum() + buckets)
    gains = np.array([math.floor(1000 * math.log((float(b) + 1) * s / ((float(a) + 1) * t))) for a, b in zip(own, wanted)], np.int64)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _blocks(batches):
            bucket, owner, n_words = features(texts, longest, buckets)
            weight = np.zeros(len(texts), np.int64)
            np.add.at(weight, owner, gains[bucket])
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(n_words), pa.array(np.bincount(owner, minlength=len(texts))), pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    id_type = docs.schema[id_col].dataType.simpleString()
    weighed = _texts(docs.withColumn("id", F.col(id_col)), text_col, "id").mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((chance + 0.5) / 4294967296.0)))
    # Ranking reads its input twice; texts are not to be scanned again for that.
    scored = weighed.withColumn("score", F.col("weight") + noise).checkpoint()
    able = F.col("n_words") >= least_words
    order = [able.desc(), F.col("score").desc(), F.col("id")]
    ranked = running_sums(in_slices(scored, [], order), [], order, {"place": F.lit(1), "able": able.cast("int")}).checkpoint()
    n = ranked.agg(F.max("able")).first()[0] or 0
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("place") <= int(share * n // 100), F.col("place")).alias("rank"))
