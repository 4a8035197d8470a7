"""Web archives: one gzip member per record, read as a stream.

Pages are written as WARC 1.1 files. Pages with equal payloads are stored once: the
one with the smallest id is a response record, the others are revisit records that
name it. The reader inflates one member at a time, takes as many bytes as the
record's Content-Length says and checks the payload against its digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.llm.files import one_file_a_task, open_new, open_stored
from cartledger.session import materialize, new_run_folder

CHUNK = 1 << 16
DIGESTS = ("md5", "sha1", "sha256", "sha512")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(fields: list[tuple[str, str]], body: bytes) -> bytes:
    """One WARC record as a gzip member. Line breaks inside a field become spaces."""
    head = "".join(f"{k}: {' '.join(str(v).splitlines())}\r\n" for k, v in fields)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return b"".join([packer.compress(b"WARC/1.1\r\n" + head.encode() +
                                     b"Content-Length: %d\r\n\r\n" % len(body)),
                     packer.compress(body), packer.compress(b"\r\n\r\n"), packer.flush()])


class _Members:
    """Bytes of a gzip file, member after member, inflated as they are needed."""

    def __init__(self, stream):
        self._stream, self._raw, self._inflater = stream, b"", None
        self._out = bytearray()

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the file."""
        self._raw = self._raw or self._stream.read(CHUNK)
        self._inflater, self._out = zlib.decompressobj(31), bytearray()
        return bool(self._raw)

    def _fill(self) -> bool:
        if self._inflater.eof:
            return False
        self._raw = self._raw or self._stream.read(CHUNK)
        if not self._raw:
            raise ValueError("the archive ends inside a record")
        self._out += self._inflater.decompress(self._raw, CHUNK)
        self._raw = self._inflater.unused_data or self._inflater.unconsumed_tail
        return True

    def line(self) -> bytes:
        while (end := self._out.find(b"\r\n")) < 0:
            if not self._fill():
                raise ValueError("a record ends inside its header")
        line = bytes(self._out[:end])
        del self._out[:end + 2]
        return line

    def take(self, size: int):
        """Yield the next ``size`` bytes in chunks."""
        while size:
            if not self._out and not self._fill():
                raise ValueError("a record is shorter than its Content-Length")
            chunk = bytes(self._out[:size])
            del self._out[:size]
            size -= len(chunk)
            yield chunk

    def finish(self) -> None:
        while self._fill():
            pass
        if self._out != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")


def stored_digest(fields: dict[str, str]) -> tuple[str, bytes] | None:
    """Algorithm and value of a record's payload digest, which may be in hex or base 32.

    None without a digest or for an algorithm that is not known here.
    """
    name, _, value = fields.get("warc-payload-digest", "").partition(":")
    name = name.lower().replace("-", "")
    if name not in DIGESTS:
        return None
    if len(value) == 2 * hashlib.new(name).digest_size:
        return name, bytes.fromhex(value)
    value = value.upper().rstrip("=")
    return name, base64.b32decode(value + "=" * (-len(value) % 8))


def read_records(stream, with_payload: bool = True):
    """Yield (fields, payload, payload bytes, payload SHA-256) of each record of a file.

    ``payload`` is None if not asked for; then a record of any size takes one chunk of
    memory. Raises ValueError where framing or a stored digest does not hold; a record
    without a digest is taken as it is.
    """
    members = _Members(stream)
    while members.next_member():
        if not members.line().startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields = {}
        while line := members.line():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        digest, size, kept = hashlib.sha256(), 0, []
        stored = stored_digest(fields) if fields["warc-type"] == "response" else None
        check = digest if stored is None or stored[0] == "sha256" else hashlib.new(stored[0])
        head = bytearray() if fields.get("content-type", "").startswith("application/http") else None
        for chunk in members.take(int(fields["content-length"])):
            if head is not None:
                head += chunk
                if (end := head.find(b"\r\n\r\n")) < 0:
                    continue
                chunk, head = bytes(head[end + 4:]), None
            digest.update(chunk)
            if check is not digest:
                check.update(chunk)
            size += len(chunk)
            if with_payload:
                kept.append(chunk)
        members.finish()
        if stored and check.digest() != stored[1]:
            raise ValueError(f"digest of {fields.get('warc-record-id')} does not hold")
        yield fields, b"".join(kept) if with_payload else None, size, digest.hexdigest()


def plan_records(pages: DataFrame, shared_bytes: int = 100) -> DataFrame:
    """Decide per page (page_id, url, html) which record stores its payload.

    Adds payload_bytes, payload_digest and first_id, the smallest page_id with an equal
    payload. Payloads under ``shared_bytes`` are always stored; first_id is then NULL,
    as it is where no such page has an id.
    """
    html = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", "html", F.length(html).cast("bigint")
                        .alias("payload_bytes"), F.sha2(html, 256).alias("payload_digest"))
    firsts = (rows.where(F.col("payload_bytes") >= shared_bytes).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # Stored, the list is broadcast where it is small; else a hot payload's rows can be split.
    return rows.join(materialize(firsts, "warc-payloads"), "payload_digest", "left")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per page to WARC files in ``folder`` and return their stored list.

    A file closes once it holds ``file_bytes``. NULL html is an empty payload. Repeated
    rows are written each; those with the smallest id are all responses.
    """

    def write(batches):
        stream = None
        for batch in batches:
            for page_id, url, html, size, digest, first in zip(*(batch.column(c).to_pylist() for c in (
                    "page_id", "url", "html", "payload_bytes", "payload_digest", "first_id"))):
                if stream is None:
                    stream, path = open_new(folder, ".warc.gz")
                    written = records = 0
                fields = [("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
                          ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", url or ""),
                          ("WARC-Payload-Digest", f"sha256:{digest}"),
                          ("Page-ID", "" if page_id is None else page_id)]
                if first is None or first == page_id:
                    data = record_bytes([("WARC-Type", "response"), *fields, (
                        "Content-Type", "application/http; msgtype=response")],
                        HTTP_HEAD + (html or "").encode())
                else:
                    data = record_bytes([("WARC-Type", "revisit"), *fields, ("WARC-Profile", PROFILE),
                                         ("Refers-To-Page-ID", first), ("Payload-Bytes", size)], b"")
                stream.write(data)
                written, records = written + len(data), records + 1
                if written >= file_bytes:
                    stream.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
                    stream = None
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return materialize(plan_records(pages).mapInArrow(write, "path string, records bigint"),
                       "warc-files")


def read_archives(files: DataFrame) -> DataFrame:
    """Read archive files (column path), a row per response and revisit record.

    Columns: page_id, payload_bytes, payload_digest (lower-case hex SHA-256), record_type
    (response or revisit), refers_to (the response's page_id, else NULL), url. Archives
    from elsewhere have no page ids; their revisits have no size, and a digest only if it
    is a SHA-256. What a record does not state is NULL.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("url", pa.string())])

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with open_stored(path) as stream:
                    for fields, _, size, digest in read_records(stream, with_payload=False):
                        if fields["warc-type"] == "revisit":
                            name, value = stored_digest(fields) or ("", b"")
                            size = _number(fields, "payload-bytes")
                            digest = value.hex() if name == "sha256" else None
                        elif fields["warc-type"] != "response":
                            continue
                        rows.append((_number(fields, "page-id"), size, digest, fields["warc-type"],
                                     _number(fields, "refers-to-page-id"), fields.get("warc-target-uri")))
                        if len(rows) == 10_000:
                            yield _batch(rows, schema)
                            rows = []
                if rows:
                    yield _batch(rows, schema)

    return one_file_a_task(files.select("path")).mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, url string")


def _number(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if fields.get(name) else None


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages (page_id, url, html) to archives and return what reading them gives."""
    folder = new_run_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder))
