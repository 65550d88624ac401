"""Web archives: WARC records in seekable Zstandard bundles, with an index of record places.

A bundle is a file of independent Zstandard frames, each with a group of whole records, and ends with the table of
frame sizes that the seekable format defines; ordinary tools read it as one stream. The index gives the frame
and the place in it for each record, so one record costs one frame to read. Equal payloads are stored once: later
pages become revisit records.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.workspace import run_dir

# Seekable format: a skippable frame with one entry of two sizes for each frame, then count, flags and a closing number.
SKIPPABLE_FRAME, SEEKABLE_END = 0x184D2A5E, 0x8F92EAB1
LEAST_REVISIT = 100


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """Closing frame for frames of the given (compressed, plain) sizes."""
    body = b"".join(struct.pack("<II", *pair) for pair in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE_END)
    return struct.pack("<II", SKIPPABLE_FRAME, len(body)) + body


def read_seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """(start, compressed size) of each frame of a bundle."""
    count, _, end = struct.unpack("<IBI", bundle[-9:])
    if end != SEEKABLE_END:
        raise ValueError("not a seekable Zstandard bundle")
    at, frames = 0, []
    for compressed, _ in struct.iter_unpack("<II", bundle[len(bundle) - 9 - 8 * count: len(bundle) - 9]):
        frames.append((at, compressed))
        at += compressed
    return frames


def record_name(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response record, or a revisit record without the payload if ``refers_to`` names an earlier page."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_name(page_id)}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
            f"WARC-Target-URI: {'' if url is None else ' '.join(url.split())}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_name(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of a run of plain records."""
    def headers(text: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])

    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = headers(data[at:end])
        begin, size = end + 4, int(head["Content-Length"])
        split = data.index(b"\r\n\r\n", begin) + 4
        yield head, headers(data[begin: split - 4]), data[split: begin + size]
        at = begin + size + 4


def write_archive(pages: DataFrame, folder: str, frame_bytes: int = 1 << 18, bundle_bytes: int = 16 << 20) -> DataFrame:
    """Writes ``pages`` (``page_id, url, html``) as bundles in a new ``folder`` and returns their index.

    The index has ``page_id, file, frame, frame_start, frame_size, offset``. Of pages with equal payloads of at least
    100 bytes those with the smallest id are responses and the others revisit it. Small payloads, and those under a
    null id or with no id to refer to, are always responses. Null pages are empty. A row delivered twice is written
    twice. ``folder`` is a URI or path that all executors reach. A task that is repeated writes new files, and the
    index, which is fixed before this function returns, names only those of the attempt that counted.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.filter(F.length("payload") >= LEAST_REVISIT)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    linked = rows.join(firsts, "digest", "left").withColumn("refers_to", F.expr("CASE WHEN page_id > first THEN first END"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        store.create_dir(root, recursive=True)
        packer = zstandard.ZstdCompressor(level=3)
        frames, sizes, places, plain, held, at = [], [], [], [], 0, 0

        def close_frame() -> None:
            nonlocal held, at
            frames.append(packer.compress(b"".join(plain)))
            sizes.append((len(frames[-1]), held))
            for place in places:
                if place["frame"] == len(frames) - 1:
                    place |= {"frame_start": at, "frame_size": len(frames[-1])}
            at += len(frames[-1])
            plain.clear()
            held = 0

        def close_bundle() -> pa.RecordBatch:
            nonlocal at
            name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                for frame in frames:
                    out.write(frame)
                out.write(seek_table(sizes))
            index = pa.RecordBatch.from_pylist([p | {"file": name} for p in places], schema)
            frames.clear(), sizes.clear(), places.clear()
            at = 0
            return index

        schema = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("frame_start", pa.int64()),
                            ("frame_size", pa.int64()), ("offset", pa.int64())])
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, digest, refers_to = (batch.column(c)[i].as_py() for c in ("page_id", "url", "digest", "refers_to"))
                record = warc_record(page_id, url, batch.column("payload")[i].as_py(), digest, refers_to)
                places.append({"page_id": page_id, "frame": len(frames), "offset": held})
                plain.append(record)
                held += len(record)
                if held >= frame_bytes:
                    close_frame()
                if at >= bundle_bytes:
                    yield close_bundle()
        if plain:
            close_frame()
        if places:
            yield close_bundle()

    return (linked.select(F.col("page_id").cast("long"), "url", "payload", "digest", F.col("refers_to").cast("long"))
            .mapInArrow(write, "page_id long, file string, frame int, frame_start long, frame_size long, offset long").checkpoint())


def read_archive(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """Every record of the files that ``index`` names: ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, html``.

    ``payload_bytes`` is the full payload's size, for a revisit too; its ``html`` is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for content in batch.column("content"):
                bundle = content.as_buffer().to_pybytes()
                for start, size in read_seek_table(bundle):
                    rows = []
                    for head, http, payload in read_records(unpacker.decompress(bundle[start: start + size])):
                        revisit = head["WARC-Type"] == "revisit"
                        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
                        rows.append({"page_id": page_of(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"], "record_type": head["WARC-Type"],
                                     "refers_to": page_of(head["WARC-Refers-To"]) if revisit else None, "payload_digest": digest,
                                     "payload_bytes": int(http["Content-Length"]), "html": None if revisit else payload.decode()})
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("html", pa.string())])
    ddl = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, html string"
    counted = index.select("file").distinct()
    if counted.isEmpty():
        return spark.createDataFrame([], ddl)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    named = files.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(counted, "file", "left_semi")
    return named.select("content").mapInArrow(read, ddl)


def read_page(folder: str, place: dict) -> str | None:
    """The HTML of one record, read through its index row; null for a revisit."""
    store, root = pyarrow.fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
    with store.open_input_file(f"{root}/{place['file']}") as file:
        file.seek(place["frame_start"])
        plain = zstandard.ZstdDecompressor().decompress(file.read(place["frame_size"]))
    head, _, payload = next(read_records(plain[place["offset"]:]))
    return None if head["WARC-Type"] == "revisit" else payload.decode()


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives every page in a new folder and returns what the archive says of it."""
    folder = run_dir(spark, "archive")
    index = write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archive(spark, folder, index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
