"""WARC archives compressed record by record with a shared Zstandard dictionary.

Each archive file starts with a skippable frame that holds the dictionary;
every record follows as a Zstandard frame of its own, so one record can be
read without the others.  A record whose payload another record already holds
is written as a revisit of it: of equal payloads, the smallest id keeps the
response.

Files are written by Spark's own writer, one per partition, so a lost task is
simply written again and any file system that Spark reaches will do.  That
writer ends each row with a separator; here it is an empty skippable frame,
which readers of the format pass over.

The dictionary is trained on a bounded sample (``sample_records`` records, the
first ``SAMPLE_BYTES`` of each).

Defined cases: null payloads are empty payloads; rows that repeat both id and
payload are all responses; very long payloads are stored whole, and one task
holds one of them at a time beside its batch; an empty table gives no records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
SAMPLE_BYTES = 16_384
RECORD = ("record_id string, record_type string, uri string, payload binary, payload_bytes long, "
          "payload_digest string, refers_to string")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id, uri: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record: a response, or a revisit of record ``refers_to``."""
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:x-record:{quote(str(record_id))}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(uri or '', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:x-record:{quote(str(refers_to))}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORD``; raises if a stored payload does not match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    named = lambda value: unquote(value.removeprefix("<urn:x-record:").removesuffix(">"))
    sha, refers_to, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To"), None
    if refers_to is None:
        payload = rest[len(HTTP_HEAD):int(fields["Content-Length"])]
        if digest(payload) != sha:
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return (named(fields["WARC-Record-ID"]), fields["WARC-Type"], fields["WARC-Target-URI"], payload,
            int(fields["X-Payload-Length"]), sha, refers_to and named(refers_to))


def build_dictionary(samples: list[bytes], size: int = 65_536) -> bytes:
    """A trained dictionary; with too few samples to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The decompressed records of one archive file, in order."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:8 + size]))
    at = 8 + size
    while at < len(archive):
        if archive.startswith(EMPTY_FRAME, at):
            at += len(EMPTY_FRAME)
            continue
        # A frame runs to a separator; should its data hold the same bytes, it runs on to the next.
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            end = archive.find(EMPTY_FRAME, at + 1)
            end = len(archive) if end < 0 else end
            if end <= at:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(archive[at:end]))
            at = end
        yield b"".join(parts)


def sample_payloads(pages: DataFrame, id_col: str, uri_col: str, payload_col: str, records: int) -> list[tuple]:
    """About ``records`` rows, never more: id, uri and the start of the payload.

    Ids below a threshold on their hash are taken, so tasks send the driver no
    payload that it does not need, however many tasks there are.
    """
    share = 0.8 * records / max(1, pages.count())
    rows = pages if share >= 0.8 else pages.filter(
        F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) < int(share * (1 << 40)))
    start = F.substring(F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")), 1, SAMPLE_BYTES)
    return [(r[0], r[1], bytes(r[2])) for r in
            rows.select(id_col, F.col(uri_col).cast("string"), start).limit(records).collect()]


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0, sample_records: int = 500,
                   level: int = 3, date: str = "2024-01-01T00:00:00Z") -> None:
    """Writes a record per row of ``pages`` into archives under ``path``.

    Payloads of at least ``least_bytes`` bytes are stored once.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"),
                        payload.alias("payload")).withColumn("sha", F.sha1("payload"))
    sampled = sample_payloads(pages, id_col, uri_col, payload_col, sample_records)
    blank = record_bytes(0, "", b"", None, date)
    dictionary = build_dictionary([blank] + [record_bytes(key, uri, body, None, date) for key, uri, body in sampled])
    repeated = (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("sha")
                .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    planned = rows.join(repeated, "sha", "left").select(
        "id", "uri", "payload", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to"))

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary))
        lead = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            frames = [writer.compress(record_bytes(key, uri, body, None if pd.isna(other) else other, date))
                      for key, uri, body, other in zip(batch["id"], batch["uri"], batch["payload"],
                                                       batch["refers_to"].astype(object))]
            yield pd.DataFrame({"frame": lead + frames})
            lead = []

    planned = planned.withColumn("refers_to", F.col("refers_to").cast("string"))
    (planned.mapInPandas(compress, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME.decode()).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``, with the columns of ``RECORD``; a revisit has no payload of its own."""
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for record in read_frames(archive) if len(archive) else ():
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > 8_000_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORD)
