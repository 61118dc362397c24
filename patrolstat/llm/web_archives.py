"""Web archives: WARC records in ZIP packages, written and read in parts.

A package holds its records as a stored (not deflated) member,
``archive/data.warc.gz``, in which each record is a gzip member of its own,
and an index of their places. A reader finds both through the package's
central directory and fetches any range of records without unpacking it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.storage import shared_folder, stored
from patrolstat.sources.tables import read_table

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Payloads under this size are always stored themselves.
MIN_REVISIT_BYTES = 0
# Records are fetched in ranges of about this many bytes.
RANGE_BYTES = 4_000_000
_ID = "urn:page:"
# The table holds no capture time.
_DATE = "1970-01-01T00:00:00Z"
_TAIL = 65_557


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def clean_url(url: str) -> str:
    """``url`` without spaces and control characters, which end a field."""
    return re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record of the page ``refers_to``,
    which keeps the HTTP header but not the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": _DATE,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = clean_url(url)
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{_ID}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """(page id, payload bytes, payload digest, type, page revisited) of a
    record; the digest of a stored payload is computed anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(value) if (value := fields[name][1 + len(_ID):-1]) else None
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page("WARC-Record-ID"), size, fields["WARC-Payload-Digest"][5:], "revisit", page("WARC-Refers-To")
    return page("WARC-Record-ID"), len(payload), payload_digest(payload), "response", None


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute path."""
    local = re.fullmatch(r"(?:file:)?(?://)?(/.*)", folder)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(folder)


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the smallest
    page_id with an equal payload, null for that page itself."""
    size, digest = F.coalesce(F.octet_length("html"), F.lit(0)), F.sha1(F.coalesce("html", F.lit("")))
    keyed = pages.select("page_id", "url", "html", size.alias("size"), digest.alias("digest"))
    keys = stored(keyed.filter(F.col("size") >= min_bytes).select("page_id", "size", "digest").distinct())
    first = keys.groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = (keys.join(first.filter("n > 1"), ["digest", "size"])
                .filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
                .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to"))
    return (keyed.join(revisits, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")),
                       "left").select("page_id", "url", "html", "refers_to"))


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) as one package per
    partition and return the packages' paths, stored. A task that is run
    again writes a file of its own; only listed files count."""
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _file_system(folder)
        task = TaskContext.get()
        path = f"{path}/pages-{task.partitionId():05d}-{task.taskAttemptId()}.wacz"
        system.create_dir(path.rpartition("/")[0], recursive=True)
        index, at = [], 0
        with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for frame in frames:
                    for row in frame.itertuples(index=False):
                        ids = [None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to)]
                        record = gzip.compress(warc_record(ids[0], row.url, (row.html or "").encode(), ids[1]), 6, mtime=0)
                        records.write(record)
                        place = {"offset": at, "length": len(record), "filename": RECORDS}
                        index.append(f"{clean_url(row.url or '-')} {_DATE} {json.dumps(place)}\n")
                        at += len(record)
            package.writestr(INDEX, "".join(index))
        yield pd.DataFrame({"path": [path]})

    return stored(pages.select("page_id", "url", "html", "refers_to").mapInPandas(write, "path string"))


class Member(NamedTuple):
    """Where a stored member's bytes lie in its package."""
    start: int
    size: int


def read_directory(source) -> dict[str, Member]:
    """The stored members of a ZIP package, by name, from its central
    directory (ZIP64 or plain). ``source`` has size() and read_at()."""
    end = source.size()
    tail = source.read_at(min(end, _TAIL), max(0, end - _TAIL))
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP package")
    size, start = struct.unpack("<LL", tail[at + 12:at + 20])
    if at >= 20 and tail[at - 20:at - 16] == b"PK\x06\x07":
        place, = struct.unpack("<Q", tail[at - 12:at - 4])
        size, start = struct.unpack("<QQ", source.read_at(56, place)[40:56])
    directory, members, at = source.read_at(size, start), {}, 0
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, *lengths = struct.unpack("<LLHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<L", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + lengths[0]].decode()
        extra = directory[at + 46 + lengths[0]:at + 46 + sum(lengths[:2])]
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # 64-bit values stand in for those that are all ones above.
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4:4 + length // 8 * 8]))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + length:]
        if method == 0:
            own = struct.unpack("<HH", source.read_at(4, header + 26))
            members[name] = Member(header + 30 + sum(own), packed)
        at += 46 + sum(lengths)
    return members


def record_ranges(packages: DataFrame, folder: str) -> DataFrame:
    """(path, start, lengths): ranges of neighbouring records in packages."""
    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = _file_system(folder)
        for frame in frames:
            for path in frame["path"]:
                with system.open_input_file(path) as source:
                    members = read_directory(source)
                    lines = source.read_at(members[INDEX].size, members[INDEX].start).decode().split("\n")[:-1]
                first, ranges = members[RECORDS].start, []
                for place in (json.loads(line[line.rindex("{"):]) for line in lines):
                    if not ranges or sum(ranges[-1][2]) >= RANGE_BYTES:
                        ranges.append((path, first + place["offset"], []))
                    ranges[-1][2].append(place["length"])
                yield pd.DataFrame(ranges, columns=["path", "start", "lengths"])

    return packages.mapInPandas(locate, "path string, start long, lengths array<long>")


def read_records(ranges: DataFrame, folder: str) -> DataFrame:
    """The records in ``ranges``: page_id, payload_bytes, payload_digest,
    record_type and refers_to."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = _file_system(folder)
        for frame in frames:
            for path, start, lengths in frame.itertuples(index=False):
                with system.open_input_file(path) as source:
                    data, at, rows = source.read_at(int(sum(lengths)), start), 0, []
                for length in lengths.tolist():
                    rows.append(parse_record(gzip.decompress(data[at:at + length])))
                    at += length
                yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                                  "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    # Ranges are short rows that stand for much data: with a number given, Spark
    # does not gather them in one task.
    tasks = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to web archive packages in the
    shared folder and read all records back.

    Null payloads are empty ones. Pages with a null id are revisits of a page
    with an equal payload if one has an id. Rows that repeat both id and
    payload are written alike. An empty table gives no records.
    """
    folder = shared_folder(pages.sparkSession)
    packages = write_packages(with_revisits(pages), folder)
    return read_records(record_ranges(packages, folder), folder)


def archived_pages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record as read back from its web archive."""
    return archived_pages(read_table(spark, tables_dir, "pages"))
