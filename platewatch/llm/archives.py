"""Web archives (WARC) in zstandard form, written and read by Spark tasks.

An archive starts with a skippable frame that holds the compression dictionary.
Every record follows as a frame of its own.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, stored, work_path
from .common import table

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = 0xFD2FB528
RECORD_ID = re.compile(r"<urn:page:(-?\d*)>")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def name_of(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names an equal one."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name_of(page_id), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if revisit:
        headers |= {"WARC-Refers-To": name_of(refers_to), "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name, without the first line."""
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def parse(raw: bytes | Exception) -> dict:
    """The record's columns; ``problem`` says what is wrong with it, and is null if nothing is."""
    found = dict.fromkeys(RECORDS.names)
    if isinstance(raw, Exception):
        return found | {"problem": f"{type(raw).__name__}: {raw}"}
    try:
        head, _, rest = raw.partition(b"\r\n\r\n")
        if not head.startswith(b"WARC/1."):
            raise ValueError("no WARC version line")
        warc = fields(head)
        block = rest[:-4]
        if rest[-4:] != b"\r\n\r\n" or int(warc["content-length"]) != len(block):
            raise ValueError("the block's length differs from its header")
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, size, own = warc["warc-type"], int(fields(http)["content-length"]), warc["warc-payload-digest"][5:]
        if kind == "response" and (size != len(payload) or own != digest(payload)):
            raise ValueError("the payload differs from its length or digest")
        ids = [int(m[1]) if (m := RECORD_ID.fullmatch(warc.get(k, ""))) and m[1] else None
               for k in ("warc-record-id", "warc-refers-to")]
        return found | {"page_id": ids[0], "url": warc["warc-target-uri"], "record_type": kind, "refers_to": ids[1],
                        "payload_bytes": size, "payload_digest": own, "payload": payload if kind == "response" else None}
    except (ValueError, KeyError) as error:
        return found | {"problem": f"{type(error).__name__}: {error}"}


def leading_dictionary(content: bytes) -> tuple[zstandard.ZstdDecompressor, int]:
    """A decoder with the dictionary of the leading skippable frame, if there is one, and where the records begin."""
    at, dictionary = 0, None
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", content, 4)[0]
        raw, at = content[8:8 + size], 8 + size
        if raw[:4] == struct.pack("<I", ZSTD_MAGIC):
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary = zstandard.ZstdCompressionDict(raw) if raw else None
    return (zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()), at


def frames(content: bytes) -> Iterator[bytes | Exception]:
    """The decoded frames of an archive; where some can't be decoded, the error stands for them once.

    Reading goes on at the next place that starts like a frame and decodes.
    """
    try:
        decoder, at = leading_dictionary(content)
    except (zstandard.ZstdError, struct.error) as error:
        yield error
        return
    damaged = False
    while 0 <= at < len(content):
        begin, frame, parts = at, decoder.decompressobj(), []
        try:
            while not frame.eof:
                if at >= len(content):
                    raise ValueError("the archive ends inside a frame")
                parts.append(frame.decompress(content[at:at + 65536]))
                at = min(at + 65536, len(content)) - len(frame.unused_data)
        except (zstandard.ZstdError, ValueError) as error:
            if not damaged:
                yield error
            damaged, at = True, content.find(struct.pack("<I", ZSTD_MAGIC), begin + 1)
            continue
        damaged = False
        yield b"".join(parts)


def train(payloads: list[bytes], size: int) -> bytes:
    """A dictionary for the payloads; empty if there is too little to learn from."""
    try:
        return zstandard.train_dictionary(size, payloads).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   text_col: str = "html", least_bytes: int = 0, archive_bytes: int = 32 << 20,
                   sample_rows: int = 500, dictionary_bytes: int = 32 << 10) -> DataFrame:
    """Write a record per page below ``folder`` (shared storage) and return the archives' names and record counts.

    Of equal payloads of at least ``least_bytes`` the page with the largest id is
    stored, and the others refer to it.  A null text is an empty payload.  Ids
    must be unique.  The dictionary is trained on the first 64 KB of at most
    ``sample_rows`` pages.  Each archive belongs to one task and gets its name
    only when it is complete, so a repeated task replaces its own archive.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text.alias("text"))
    sizes = stored(rows.select("id", F.octet_length("text").alias("size"), F.unhex(F.sha2("text", 256)).alias("hash")),
                   "payload-hashes")
    first = sizes.where(F.col("size") >= least_bytes).groupBy("hash").agg(F.max("id").alias("response"))
    revisits = (sizes.join(first, "hash").where((F.col("size") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("response")))
                .groupBy("id").agg(F.max("response").alias("refers_to")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    some = rows.where("text != ''").select(F.substring("text", 1, 65536).alias("text")).limit(sample_rows).toArrow()
    dictionary = train([t.encode() for t in some["text"].to_pylist()], dictionary_bytes)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    ship_package()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}.warc.zst"
        passing = f"{root}/_{name}.{task.taskAttemptId()}"
        encoder = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        count, file = 0, None
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, payload, refers_to = (c[row].as_py() for c in batch.columns)
                if file is None:
                    store.create_dir(root)
                    file = store.open_output_stream(passing)
                    file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                file.write(encoder.compress(record(page_id, url, payload.encode("utf-8", "replace"), refers_to, date)))
                count += 1
        if file is not None:
            file.close()
            store.move(passing, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})

    parts = rows.repartition(int(total // archive_bytes) + 1, "id")
    linked = parts.join(revisits, parts["id"] == revisits["id"], "left").select(parts["id"], "url", "text", "refers_to")
    return stored(linked.mapInArrow(write, "archive string, records bigint"), "archives")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, checked against its headers.

    ``payload_bytes`` and ``payload_digest`` describe the full payload for
    revisits too.  A damaged record gives a row with its ``problem``, and so do
    frames that can't be decoded (one row for all that follow each other).  Without
    ``payloads`` the column ``payload`` stays null.
    """
    ship_package()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found, size = [], 0
                for raw in frames(batch.column(0)[row].as_py()):
                    found.append(parse(raw) if payloads else parse(raw) | {"payload": None})
                    size += found[-1]["payload_bytes"] or 0
                    if size > 8 << 20 or len(found) >= 10_000:
                        yield pa.RecordBatch.from_pylist(found, RECORDS)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, RECORDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary, problem string")


def archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the archives give it back after a round trip."""
    place = work_path(spark, "warc")
    write_archives(table(spark, folder, "pages"), place)
    return read_archives(spark, place, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
