"""Web archives: write pages as WARC files and read such files back, damaged ones too.

Every record is a gzip member of its own, as archives have it, so damage in one
leaves the others readable.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 20_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
END = b"\r\n\r\n"
ENTRY = "file string, start long, end long, problem string, record_id string, type string, uri string, refers_to string, digest string, payload_bytes long, payload binary"
BATCH_BYTES = 4 << 20


def _member(record: bytes) -> bytes:
    """A gzip member, or two, whose last byte is zero.

    The last byte of a member is the top byte of its content's length: zero
    under 16 MB.  Behind a longer record follows an empty member.
    """
    out = gzip.compress(record, 6, mtime=0)
    return out if out[-1] == 0 else out + gzip.compress(b"", mtime=0)


def _record(page: dict, date: str) -> bytes:
    payload, revisit = page["payload"], page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", page["uri"] or "")
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['id']}>", "WARC-Date": date, "WARC-Target-URI": uri}
    fields |= {"WARC-Payload-Digest": f"sha256:{page['digest']}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + END


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", least_revisit_bytes: int = LEAST_REVISIT_BYTES, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record for each page to new archive files in the folder `path`.

    Of pages with equal payloads of at least `least_revisit_bytes`, that with the
    smallest id is a response; the others are revisits that refer to it and hold
    no payload.  A null payload is empty.  Rows without an id are responses.
    A task starts a new file after `records_per_file` records, which keeps files
    below the 2 GB that the reader takes if records have under 100 KB on average
    when compressed.
    The files go through Spark's text writer, so any store will do: the line end
    it adds is a zero byte, which completes each gzip member.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).alias("uri"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    long = rows.where((F.octet_length("payload") >= least_revisit_bytes) & F.col("id").isNotNull())
    copied = long.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(copied, "digest", "left").withColumn("refers_to", F.when(F.col("original") != F.col("id"), F.col("original"))).drop("original")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 64):
                yield pa.RecordBatch.from_arrays([pa.array([_member(_record(p, date))[:-1] for p in batch.slice(part, 64).to_pylist()], pa.binary())], ["member"])

    rows.mapInArrow(build, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


def _parse(data: bytes, at: int) -> tuple[dict | None, int, str | None]:
    """The plain record at a place, where it ends, and what is wrong with it."""
    start = data.find(END, at) + 4 if data.startswith(VERSION, at) else 0
    if start < 4:
        return None, at, "no version line or header end"
    lines = data[at : start - 4].split(b"\r\n")
    fields = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in (x.partition(b":") for x in lines[1:])}
    if not fields.get("content-length", "").isdecimal():
        return None, at, "no content length"
    size = int(fields["content-length"])
    if data[start + size : start + size + 4] != END:
        return None, at, "content length does not lead to a record end"
    block = payload = data[start : start + size]
    n = size
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END)
        told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        n = int(told[1]) if told and fields.get("warc-type") == "revisit" else len(payload)
    digest = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") != "revisit" and digest.startswith("sha256:") and digest[7:] != hashlib.sha256(payload).hexdigest():
        return None, at, "payload does not match its digest"
    found = {"record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"), "digest": digest or None, "payload_bytes": n, "payload": payload}
    return found, start + size + 4, None


def _inflate(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content of the member at a place, up to the damage if there is any, where it ends, and what is wrong with it."""
    inflate, parts, step, view = zlib.decompressobj(31), [], 1 << 16, memoryview(data)
    while at < len(data) and not inflate.eof:
        before = inflate.copy()
        try:
            parts.append(inflate.decompress(view[at : at + step]))
            at += step
        except zlib.error as e:
            # a failed call returns nothing, so go on in smaller steps up to the very byte
            inflate, step = before, step // 2
            if not step:
                with suppress(zlib.error):  # that byte may still end some content
                    tail = view[at : at + 1]
                    while part := before.decompress(tail, 1):
                        parts.append(part)
                        tail = before.unconsumed_tail
                return b"".join(parts), at, f"damaged member: {e}"
    if not inflate.eof:
        return b"".join(parts), len(data), "member cut short"
    return b"".join(parts), min(at, len(data)) - len(inflate.unused_data), None


def _read_at(data: bytes, at: int) -> tuple[list[dict], int, list[str]]:
    """Records of the member or the plain record at a place, where it ends, and what is wrong with it.

    The end of a damaged member is not known; it is given as `at`.
    """
    if not data.startswith(MEMBER, at):
        found, end, problem = _parse(data, at)
        return [found] if found else [], end, [problem] if problem else []
    content, end, damage = _inflate(data, at)
    out, problems, place, whole = [], [], 0, True
    while 0 <= place < len(content):
        found, following, problem = _parse(content, place)
        if found:
            out.append(found)
        else:
            problems += [f"{problem}, at byte {place} of the content"] if whole else []
            following = content.find(VERSION, place + 1)
        place, whole = following, bool(found)
    return (out, at, [damage]) if damage else (out, end, problems)


def salvage(data: bytes) -> Iterator[dict]:
    """All readable records of an archive, and an entry with a `problem` for every gap.

    After a failed check the reader looks for the next version line, in a member's
    content too, or the next member from which a record can be read, and goes on
    there.  Of a damaged member, the whole records before the damage are read.
    Records and gaps of one member have its place in the archive.
    """
    at, gap, why = 0, None, None
    while at < len(data):
        found, end, problems = _read_at(data, at)
        if end == at:
            following = NEXT.search(data, at + 1)
            end = following.start() if following else len(data)
            if not found:
                gap, why = (at, problems[0]) if gap is None else (gap, why)
                at = end
                continue
        if gap is not None:
            yield {"start": gap, "end": at, "problem": why}
            gap = None
        for record in found:
            yield record | {"start": at, "end": end}
        for problem in problems:
            yield {"start": at, "end": end, "problem": problem}
        at = end
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": why}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Entries of all archive files in a folder, compressed or plain.

    Records have a null `problem`; entries with a `problem` log the bytes from
    `start` to `end` of a file that hold no readable record.  `payload_bytes` and
    `digest` of a revisit are those of the page it stands for.  A file is read by
    one task and must be smaller than 2 GB.
    """
    names = [x.split()[0] for x in ENTRY.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in ENTRY.split(", ")])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for entry in salvage(content.as_py()):
                    rows.append(dict.fromkeys(names) | entry | {"file": file.as_py()})
                    size += len(entry.get("payload") or b"") + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, ENTRY)
