"""Benchmark passages in training documents, found even where words were swapped.

Spaced seeds look at some words of a stretch and ignore the others, so a
passage with single words replaced still shares a seed with its source.  Hashes
of both sides are joined; around every hit the words of both are compared one
by one.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that count (1) and words that are ignored (0) in a stretch; all of one length.
#: Whichever two words of 13 differ, one of the masks fits somewhere beside them.
MASKS = ["11101011", "11010111", "11100111"]
SPAN = len(MASKS[0])
#: Benchmark tables of at most this size are sent to every executor.
BROADCAST_BYTES = 64 << 20
#: Flags take this many numbers of 64 bits.
FLAG_WORDS = 4096


def words(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(found, lambda w: F.xxhash64(w))


def _seed(place: Column, mask: str) -> Column:
    """Hash of the words that the mask counts in the stretch at a place of the column `words`."""
    return F.xxhash64(F.lit(mask), *(F.get("words", place + i) for i, c in enumerate(mask) if c == "1"))


def whole_masks(size: int, least_share: float) -> list[str]:
    """Masks for a whole item of `size` words: whichever words may differ, one mask ignores them all."""
    differ = size - math.ceil(size * least_share)
    parts = min(differ + 3, size) if differ else 1
    return ["".join("0" if differ and i * parts // size in ignored else "1" for i in range(size)) for ignored in combinations(range(parts), differ)]


def _flags(hashes: DataFrame) -> Column:
    """A fixed-size list of bits, set at the first bits of every hash in the table's one column."""
    places = hashes.toDF("hash").select(F.shiftrightunsigned("hash", 52).alias("word"), F.shiftrightunsigned("hash", 46).bitwiseAND(63).cast("int").alias("bit"))
    used = {r.word: r.bits for r in places.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).collect()}
    return F.split(F.lit(",".join(str(used.get(i, 0)) for i in range(FLAG_WORDS))), ",").cast("array<bigint>")


def _flagged(flags: Column, value: Column) -> Column:
    bits = F.get(flags, F.shiftrightunsigned(value, 52).cast("int"))
    return F.getbit(bits, F.shiftrightunsigned(value, 46).bitwiseAND(63).cast("int")) == 1


def _stretches(texts: DataFrame, margin: int, masks: list[str], known_words: Column | None = None, known_seeds: Column | None = None, beyond: int = 0) -> DataFrame:
    """The seeds of every text with the words around them: (other columns, seed, around).

    The masks have one length; stretches may begin or end up to `beyond` words
    outside the text.  With flags of the words and seeds to look for, places
    without known words and then those without a known seed drop out before they
    become rows.
    """
    span = len(masks[0])
    last = F.size("words") - span + beyond
    starts = F.when(last >= -beyond, F.sequence(F.lit(-beyond), last)).otherwise(F.array().cast("array<int>"))
    if known_words is None:
        texts = texts.withColumn("starts", starts)
    else:
        always = [i for i in range(span) if all(m[i] == "1" for m in masks)]
        texts = texts.withColumn("known", F.transform("words", lambda w: _flagged(known_words, w)))
        texts = texts.withColumn("starts", F.filter(starts, lambda p: reduce(and_, (F.get("known", p + i) for i in always), F.lit(True))))

    def of_mask(mask: str) -> Column:
        places = F.col("starts") if known_seeds is None else F.filter("starts", lambda p: _flagged(known_seeds, _seed(p, mask)))
        around = F.sequence(F.lit(-margin), F.lit(SPAN + margin - 1))
        return F.transform(places, lambda p: F.struct(_seed(p, mask).alias("seed"), F.transform(around, lambda i: F.get("words", p + i)).alias("around")))

    kept = [c for c in texts.columns if c not in ("words", "known", "starts")]
    return texts.select(*kept, F.explode(F.concat(*(of_mask(m) for m in masks))).alias("found")).select(*kept, "found.*")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", least_words: int = 13, least_share: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark passage: (id_col, item_col, compared, equal).

    A document is reported if some stretch of `least_words` words around a hit
    (`compared`; the whole item, if shorter) has at least `least_share` of its
    words equal to the item's at the same places (`equal`, in the best stretch).
    With the default numbers no such stretch is missed.  An item of four words or
    less has to be there word for word; null texts have no words.  Rows that share
    an id count as one document, and so do rows without an id.
    """
    margin = max(least_words - SPAN, 0)
    items = benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("words"))
    items = items.withColumn("compared", F.least(F.lit(least_words), F.size("words")))
    sizes = items.groupBy("compared").agg(F.sum(F.size("words")).alias("n")).where(F.col("compared") > 0).collect()
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    known_words = _flags(items.select(F.explode("words")))

    def hits_of(size: int, n_words: int) -> DataFrame:
        # shorter items are looked for as a whole, and only in lengths that the benchmark has
        whole = size < least_words
        masks = whole_masks(size, least_share) if whole else MASKS
        table = _stretches(items.where(F.col("compared") == size), margin, masks).withColumnRenamed("around", "item_around")
        seeds = _flags(table.select("seed"))
        if n_words * len(masks) * 8 * (SPAN + 2 * margin + 8) <= BROADCAST_BYTES:
            table = F.broadcast(table)
        return _stretches(texts, margin, masks, known_words, seeds, size - math.ceil(size * least_share) if whole else 0).join(table, "seed")

    hits = reduce(DataFrame.unionByName, (hits_of(*x) for x in ({least_words: 0} | {r.compared: r.n for r in sizes}).items()))
    same = F.zip_with("around", "item_around", lambda a, b: F.when(a == b, 1).otherwise(0))
    equal = F.greatest(*(F.aggregate(F.slice("same", i + 1, SPAN + margin), F.lit(0), lambda a, b: a + b) for i in range(margin + 1)), F.lit(0))
    found = hits.select("id", "item", "compared", same.alias("same")).select("id", "item", "compared", equal.alias("equal")).where(F.col("equal") >= F.col("compared") * least_share)
    return found.groupBy("id", "item").agg(F.max("compared").alias("compared"), F.max("equal").alias("equal")).select(F.col("id").alias(id_col), F.col("item").alias(item_col), "compared", "equal")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The documents that hold no benchmark passage, all columns as they were; rows without an id stay."""
    return docs.join(contaminated(docs, benchmark, id_col, **options).select(id_col).distinct(), id_col, "left_anti")
