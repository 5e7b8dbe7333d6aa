"""Corpus jobs: each takes (spark, data_dir) and returns a DataFrame.

The operators return texts, spans and ids; these jobs apply them to whole
tables of a data folder and reduce long values to digests that are easy to
compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import quality, secrets, url_filter, warc
from churnscope.llm.bpe import encode_and_decode
from churnscope.llm.decontamination import contaminated
from churnscope.llm.folders import new_shared_folder
from churnscope.llm.importance import draw_like_target
from churnscope.llm.sharding import shard_in_proportion
from churnscope.llm.simhash import near_duplicates
from churnscope.llm.substring_dedup import drop_repeated_passages
from churnscope.llm.suffix_dedup import drop_repeated_bytes
from churnscope.llm.vector_dedup import near_duplicate_vectors


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the same 13 in a row."""
    found = drop_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because an earlier one has the same 50 in a row."""
    found = drop_repeated_bytes(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def bpe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    return token_digests(_table(spark, data_dir, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) with the byte-level tokenizer of the folder TOKENIZER_DIR."""
    found = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is worth keeping."""
    docs = _table(spark, data_dir, "documents")
    return quality.judge(docs, quality.train(docs, _table(spark, data_dir, "labels")))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts of the known forms and the places of all."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = places(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(known, 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, with every shard holding the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_in_proportion(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each embedding to others of its label, and its group of near duplicates."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their resemblance to the benchmark's texts, word by word."""
    return draw_like_target(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), longest=1)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, by the listed rule or by mined ones."""
    return url_filter.judge(_table(spark, data_dir, "pages"), URL_RULES)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared checkpoint folder and list the records read back."""
    folder = new_shared_folder(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder).where("problem is null")

    def page(field: str) -> Column:
        return F.regexp_extract(field, r"^<urn:page:(\d+)>$", 1).try_cast("long")

    digest = F.when(F.col("type") == "revisit", F.replace("digest", F.lit("sha256:"), F.lit(""))).otherwise(F.sha2("payload", 256))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
