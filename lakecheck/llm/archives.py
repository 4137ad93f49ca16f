"""WARC archives with a shared Zstandard dictionary: writer and reader."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.session import materialize, new_work_path

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def digest_text(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP header alone."""
    revisit = refers_to is not None
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload))
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest_text(payload)}"]
    if url is not None:
        safe = url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
        head.append(f"WARC-Target-URI: {safe}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode("utf-8") + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on archived records, or their joined beginning where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:size] or b"WARC/1.1\r\n",
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   min_revisit_bytes: int = 0, archive_bytes: int = 64 << 20,
                   dictionary_bytes: int = 64 << 10) -> DataFrame:
    """Archive every page and return the committed archives (``archive``, ``records``).

    Of pages with equal HTML of at least ``min_revisit_bytes`` bytes, the one with
    the largest ``page_id`` is a response and the others are revisits of it;
    shorter ones are all responses. NULL HTML has an empty payload, a NULL
    ``page_id`` comes before all others, and repeated rows with the largest id are
    responses alike. An archive starts with a skippable frame that holds its
    dictionary, built from its own first records; each record is a frame of its
    own. A task that is run again writes new files; only the files in the returned
    table count. ``folder`` must be one that all executors share.
    """
    sized = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    groups = (sized.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1 and last is not null"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    records = sized.join(groups, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
            else (fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)

        def rolled():
            held, size = [], 0
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to"))):
                    page_id, url, payload, refers_to = (x.as_py() for x in row)
                    record = warc_record(page_id, url, payload, refers_to, date)
                    held.append(record)
                    size += len(record)
                    if size >= archive_bytes:
                        yield held
                        held, size = [], 0
            if held:
                yield held

        for held in rolled():
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            shared = build_dictionary(held, dictionary_bytes)
            packer = zstandard.ZstdCompressor(dict_data=shared, level=3, write_checksum=True)
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(shared.as_bytes())) + shared.as_bytes())
                for record in held:
                    out.write(packer.compress(record))
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"],
                                              "records": pa.array([len(held)], pa.int64())})

    return materialize(records.mapInArrow(write, "archive string, records long"), "archives")


def parse_archive(stream) -> object:
    """Yields every record of an archive as a dictionary of the columns in ``RECORDS``."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    shared = zstandard.ZstdCompressionDict(stream.read(size))
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(
        stream, read_across_frames=True), 1 << 20)

    def headers() -> dict[str, str]:
        found = {}
        while (line := plain.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8").partition(": ")
            found[key] = value
        return found

    while plain.readline():
        head = headers()
        length = int(head["Content-Length"])
        http, _, payload = plain.read(length).partition(b"\r\n\r\n")
        plain.read(4)
        number = lambda x: None if x in (None, "<urn:page:None>") else int(x[len("<urn:page:"):-1])
        revisit = head["WARC-Type"] == "revisit"
        url = head.get("WARC-Target-URI")
        yield {"page_id": number(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
               "url": url and url.replace("%0D", "\r").replace("%0A", "\n").replace("%25", "%"),
               "refers_to": number(head.get("WARC-Refers-To")), "payload": None if revisit else payload,
               "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
               "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest_text(payload)}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives listed in column ``archive``, each archive read as a stream.

    Sizes and digests of responses are those of the payload read; a revisit's are
    the ones that its headers give, and its payload is NULL.
    """
    fields = RECORDS if with_payload else RECORDS.replace(", payload binary", "")
    names = [x.split()[0] for x in fields.split(", ")]
    schema = pa.schema([(n, pa.int64() if k == "long" else pa.binary() if k == "binary" else pa.string())
                        for n, k in (x.split() for x in fields.split(", "))])

    def read(batches):
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                store, inside = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") \
                    else (fs.LocalFileSystem(), path)
                held, size = [], 0
                with store.open_input_stream(inside) as stream:
                    for record in parse_archive(stream):
                        held.append({n: record[n] for n in names})
                        size += record["payload_bytes"] if with_payload else 1
                        if size >= 16 << 20 or len(held) >= 10_000:
                            yield pa.RecordBatch.from_pylist(held, schema=schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    return archives.select("archive").mapInArrow(read, fields)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of a folder of exported tables, read the archives back and describe every record."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = write_archives(pages, new_work_path(spark, "warc"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
