"""Write web pages as WARC archives and read archives back, damaged ones too.

Every record is written as a gzip member of its own; members of many records
are read too.  The reader checks each record; when one fails, it searches for
the next member or version line that begins a valid record, goes on from there
and reports the bytes in between as a gap.
Archives lie in any file system that PyArrow can open by its address.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampyris.workspace import new_location, write_table

#: Payloads of fewer bytes are always written whole.
LEAST_REVISIT = 100
#: A new archive is begun after this many bytes, so that reading spreads over tasks.
ARCHIVE_BYTES = 32 << 20
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_STEP, _PIECE = 1 << 13, 1 << 16
#: A member that unpacks to more bytes is unpacked twice, to check it and to read it, instead of being held whole.
HELD_BYTES = 64 << 20

RECORD = T.StructType([T.StructField(n, t) for n, t in (
    ("archive", T.StringType()), ("start", T.LongType()), ("end", T.LongType()), ("kind", T.StringType()), ("record_id", T.StringType()),
    ("url", T.StringType()), ("refers_to", T.StringType()), ("payload_digest", T.StringType()), ("payload_bytes", T.LongType()),
    ("payload", T.BinaryType()))])


def make_record(kind: str, record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit has the headers of its payload only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if kind == "response":
        block += payload
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", url or "")),
            ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", str(len(block)))] + ([("WARC-Refers-To", f"<{refers_to}>")] if refers_to else [])
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_record(data: bytes) -> tuple[dict, int]:
    """A record at the start of ``data`` and its length; ``ValueError`` if any check fails."""
    cut = data.find(b"\r\n\r\n")
    if not data.startswith(_VERSION) or cut < 0:
        raise ValueError("no record header")
    head = _fields(data[:cut])
    size = int(head.get("content-length", "-1"))
    block, end = data[cut + 4:cut + 4 + size], cut + 8 + size
    if size < 0 or data[end - 4:end] != b"\r\n\r\n" or len(block) != size:
        raise ValueError("record is cut off")
    payload, digest, length = block, head.get("warc-payload-digest", "").removeprefix("sha256:"), size
    if head.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        length = int(_fields(top).get("content-length", len(payload)))
    kind = head.get("warc-type")
    if kind == "revisit":
        payload = None
    elif re.fullmatch("[0-9a-f]{64}", digest) and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("payload does not match its digest")
    names = {"record_id": "warc-record-id", "url": "warc-target-uri", "refers_to": "warc-refers-to"}
    return {k: head.get(v, "").strip("<>") or None for k, v in names.items()} | {
        "kind": kind, "payload_digest": digest or None, "payload_bytes": length, "payload": payload}, end


def _record_length(data: bytes) -> int:
    """What the header at the start of ``data`` says about the record's length; 0 without a usable header."""
    cut = data.find(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length:\s*(\d{1,10})\s*\r\n", data[:cut + 2]) if data.startswith(_VERSION) and cut >= 0 else None
    return cut + 8 + int(size[1]) if size else 0


def _unpack(file, at: int):
    """The unpacked bytes of the member at ``at``, piece by piece, each with the place in the file reached."""
    file.seek(at)
    member = zlib.decompressobj(31)
    while not member.eof:
        part = member.unconsumed_tail or file.read(_STEP)
        piece = member.decompress(part, _PIECE)
        if not part and not piece and not member.eof:
            raise ValueError("member is cut off")
        at += len(part) - len(member.unused_data if member.eof else member.unconsumed_tail)
        yield piece, at


def _records_within(pieces):
    """``(record, 0)`` for each valid record among unpacked bytes, ``(None, n)`` for ``n`` bytes that are in none."""
    data, lost = b"", 0

    def reach(size: int) -> bool:
        nonlocal data
        if len(data) >= size:
            return True
        parts, held = [data], len(data)
        while held < size and (piece := next(pieces, None)) is not None:
            parts.append(piece)
            held += len(piece)
        data = b"".join(parts)
        return held >= size

    while reach(len(_VERSION)) or data:
        while data.startswith(_VERSION) and b"\r\n\r\n" not in data and reach(len(data) + 1):
            pass
        reach(_record_length(data))
        try:
            record, size = parse_record(data)
        except ValueError:
            size = data.find(_VERSION, 1)
            if size < 0:  # a version line may have begun in the last bytes
                size = max(1, len(data) - len(_VERSION) + 1)
            lost += size
        else:
            if lost:
                yield None, lost
            lost = 0
            yield record, 0
        data = data[size:]
    if lost:
        yield None, lost


def _take_member(file, at: int):
    """What ``_records_within`` finds in the member at ``at``, and where the member ends; no end if it is damaged."""
    held, size, end = [], 0, None

    def until_damage():
        try:
            for piece, _ in _unpack(file, at):
                yield piece
        except (ValueError, zlib.error):
            return

    try:
        for piece, reached in _unpack(file, at):
            size += len(piece)
            if size <= HELD_BYTES:
                held.append(piece)
        end = reached
    except (ValueError, zlib.error):
        pass
    return _records_within(iter(held) if size <= HELD_BYTES else until_damage()), end


def _take_plain(file, at: int) -> tuple[dict, int]:
    """The valid record that begins with its version line at ``at``, and where it ends."""
    file.seek(at)
    part = file.read(_STEP)
    while b"\r\n\r\n" not in part and (more := file.read(_STEP)):
        part += more
    if len(part) < (wanted := _record_length(part)):
        part += file.read(wanted - len(part))
    record, size = parse_record(part)
    return record, at + size


def _next_start(file, at: int, size: int) -> int:
    """The next place from ``at`` on that looks like the begin of a record, or the file's end."""
    while at < size:
        file.seek(at)
        part = file.read(1 << 20)
        found = [i for i in (part.find(_MEMBER), part.find(_VERSION)) if i >= 0]
        if found:
            return at + min(found)
        at += max(1, len(part) - len(_VERSION) + 1) if at + len(part) < size else len(part) or size
    return size


def salvage(file, size: int):
    """All valid records of an open archive in order, and a record of kind ``gap`` for bytes that are in none.

    Records packed together share their member's range.  Where bytes between
    them are in none, a gap of the same range has their number, unpacked, as
    ``payload_bytes``.  Of a damaged member, records that come before the
    damage count if their digest confirms them; their range is empty, since
    the member's bytes stay in a gap.
    """
    at = gap = 0
    while at < size:
        file.seek(at)
        start, end, lost = file.read(len(_VERSION)), None, 0
        if start.startswith(_MEMBER):
            found, whole = _take_member(file, at)
            for record, missing in found:
                if record is None:
                    lost += missing
                elif whole is None:
                    if record["payload"] is not None and record["payload_digest"]:
                        yield record | {"start": at, "end": at}
                else:
                    if gap < at:
                        yield {"kind": "gap", "start": gap, "end": at}
                    if lost:
                        yield {"kind": "gap", "start": at, "end": whole, "payload_bytes": lost}
                    yield record | {"start": at, "end": whole}
                    end, gap, lost = whole, at, 0
            if end and lost:
                yield {"kind": "gap", "start": at, "end": end, "payload_bytes": lost}
        elif start == _VERSION:
            try:
                record, end = _take_plain(file, at)
            except ValueError:
                pass
            else:
                if gap < at:
                    yield {"kind": "gap", "start": gap, "end": at}
                yield record | {"start": at, "end": end}
        if end:
            at = gap = end
        else:
            at = _next_start(file, at + 1, size)
    if gap < size:
        yield {"kind": "gap", "start": gap, "end": size}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages (page_id, url, html)`` below ``folder``; ``(archive, records)`` by file.

    Null pages are empty.  Of pages with equal payloads of 100 bytes or more,
    the one of the smallest id is written whole and the others refer to it.
    A page without an id, or one that repeats the id of the first, is written
    whole.  Files of tasks that failed stay unlisted.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    # short payloads refer to none: a key of their own keeps very many empty pages out of one task
    own = F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest")).withColumn(
        "same", F.when(F.octet_length("html") >= LEAST_REVISIT, F.col("digest")).otherwise(own))
    first = (pages.where(F.octet_length("html") >= LEAST_REVISIT).groupBy("same")
             .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id < last_id"))
    joined = pages.join(first.select("same", "first_id"), "same", "left").select("page_id", "url", "html", "digest", "first_id")

    def write(batches):
        from pyarrow import fs
        system, root = fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
        system.create_dir(root, recursive=True)
        out, name, records, done = None, None, 0, []
        for batch in batches:
            for number, url, text, digest, first_id in zip(*(batch.column(c).to_pylist() for c in batch.schema.names), strict=True):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                again = number is not None and first_id is not None and first_id < number
                member = zlib.compressobj(1, wbits=31)
                record = make_record("revisit" if again else "response", f"urn:page:{'' if number is None else number}", url,
                                     text.encode("utf-8", "replace"), digest, f"urn:page:{first_id}" if again else None)
                out.write(member.compress(record) + member.flush())
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    done.append((f"{folder}/{name}", records))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())],
                                         names=["archive", "records"])

    return write_table(joined.mapInArrow(write, "archive string, records long"), new_location(pages.sparkSession, "archives"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records and gaps (columns of ``RECORD``) of the files named in column ``archive``.

    ``payloads`` says whether the payloads themselves are returned.
    """

    def read(batches):
        from pyarrow import fs
        kinds = {"start": pa.int64(), "end": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                system, path = fs.FileSystem.from_uri(archive if ":/" in archive else f"file://{archive}")
                held, weight = [], 0

                def packed(rows, name=archive):
                    return pa.RecordBatch.from_arrays(
                        [pa.array([name if c == "archive" else r.get(c) for r in rows], kinds.get(c, pa.string())) for c in RECORD.names],
                        names=RECORD.names)

                with system.open_input_file(path) as file:
                    for record in salvage(file, file.size()):
                        if not payloads:
                            record.pop("payload", None)
                        held.append(record)
                        weight += 200 + len(record.get("payload") or b"")
                        if weight > 4 << 20:
                            yield packed(held)
                            held, weight = [], 0
                yield packed(held)

    files = archives.select("archive")
    return files.repartition(max(1, min(files.count(), 10_000)), "archive").mapInArrow(read, RECORD)
