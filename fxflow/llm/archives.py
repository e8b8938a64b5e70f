"""WARC archives packaged as ZIP files: a writer, and a reader that never unpacks them.

Each package stores its members uncompressed: the WARC records and an index of
their byte ranges.  The reader parses the ZIP directory at the end of the file
(with the ZIP64 records of large packages), finds both members, and reads
records by byte range.  Packages live in the shared folder and are opened by
URI, so any file system that pyarrow can open will do.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflow.llm.common import broadcast_if_small, stored, table, text_or_empty
from fxflow.workspace import new_run_dir

RECORDS, INDEX = "archive/data.warc", "indexes/index.jsonl"
_PAGE = "urn:page:"
_READ_BYTES = 4 << 20


# --- ZIP directories ---------------------------------------------------------

@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int
    header_offset: int


def _wide_fields(extra: bytes, values: list[int]) -> list[int]:
    """Replace saturated 32-bit fields by those of the ZIP64 extra field (id 1)."""
    while len(extra) >= 4:
        kind, n = struct.unpack_from("<HH", extra)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        extra = extra[4 + n:]
    return values


def zip_members(file, size: int) -> dict[str, Member]:
    """The members that the central directory of an open ZIP file lists, by name."""
    tail_at = max(0, size - 22 - 65535 - 20)  # end record, longest comment, ZIP64 locator
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, at = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        wide = file.read(56)
        if wide[:4] != b"PK\6\6":
            raise ValueError("damaged ZIP file: its ZIP64 end record is not where the locator says")
        length, at = struct.unpack_from("<QQ", wide, 40)
    file.seek(at)
    directory, members, at = file.read(length), {}, 0
    while directory[at:at + 4] == b"PK\1\2":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode("utf-8")
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        full, packed, offset = _wide_fields(extra, [full, packed, offset])
        members[name] = Member(name, method, full, offset)
        at += 46 + n_name + n_extra + n_comment
    return members


def stored_range(file, member: Member) -> int:
    """Where the bytes of an uncompressed member begin."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed: it cannot be read by range")
    file.seek(member.header_offset)
    header = file.read(30)
    if header[:4] != b"PK\3\4":
        raise ValueError(f"damaged ZIP file: {member.name} is not where the directory says")
    n_name, n_extra = struct.unpack_from("<HH", header, 26)
    return member.header_offset + 30 + n_name + n_extra


# --- WARC records ------------------------------------------------------------

def warc_record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One record; a revisit carries the HTTP headers, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(url.split()) if url else f"{_PAGE}{page_id}"
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_PAGE}{page_id}>",
        f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{_PAGE}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode("utf-8").split("\r\n")[1:])


def _page(urn: str | None):
    number = urn and urn.strip("<>").removeprefix(_PAGE)
    return None if number in (None, "None") else int(number)


def parse_record(record: bytes) -> dict:
    """What a record says of its page; a response's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    head = _headers(head)
    http, _, payload = rest[:int(head["Content-Length"])].partition(b"\r\n\r\n")
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    response = head["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {head['WARC-Record-ID']}: its payload has another digest")
    return {"page_id": _page(head["WARC-Record-ID"]), "payload_bytes": int(_headers(http)["Content-Length"]),
            "payload_digest": digest, "record_type": head["WARC-Type"], "refers_to": _page(head.get("WARC-Refers-To")),
            "url": head["WARC-Target-URI"], "payload": payload if response else None}


# --- packages ----------------------------------------------------------------

def _packages(folder: str, max_bytes: int):
    """A function for mapInPandas: writes rows into packages and names those it finished."""
    def package(records: io.BytesIO, index: list[str]) -> dict:
        # A repeated task writes under another name; only packages named in the result are ever read.
        uri = f"{folder}/{uuid.uuid4().hex}.zip"
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        whole = io.BytesIO()
        with zipfile.ZipFile(whole, "w", zipfile.ZIP_STORED) as z:
            z.writestr(RECORDS, records.getbuffer())
            z.writestr(INDEX, "\n".join(index))
        with system.open_output_stream(path) as out:
            out.write(whole.getbuffer())
        return {"package": uri, "records": len(index)}

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, index = io.BytesIO(), []
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(
                    batch["page_id"], batch["url"], batch["html"], batch["digest"], batch["refers_to"]):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                record = warc_record(page_id, url, html.encode("utf-8"), digest, refers_to)
                index.append(json.dumps({"page": page_id, "offset": records.tell(), "length": len(record)}))
                records.write(record)
                if records.tell() >= max_bytes:
                    yield pd.DataFrame([package(records, index)])
                    records, index = io.BytesIO(), []
        if index:
            yield pd.DataFrame([package(records, index)])
    return write


def write_packages(pages: DataFrame, max_bytes: int = 32 << 20, min_revisit_bytes: int = 1000,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a WARC record per row into ZIP packages; returns ``package`` (URI) and ``records``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest id is stored as a response and the others as revisits of it.
    Rows repeated with that id are responses too.  A null page is an empty payload,
    a null URL gives the page's own URN.  A package ends once it holds
    ``max_bytes`` of records, so a task buffers that and one record.
    """
    payload = text_or_empty(html_col).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        text_or_empty(html_col).alias("html"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).alias("bytes"))
    kept = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("digest", "response"))
    kept = broadcast_if_small(stored(kept, "payload-responses"))
    refers_to = F.when(F.col("response") != F.col("page_id"), F.col("response"))
    ids = [c.cast("string").alias(name) for name, c in (("page_id", F.col("page_id")), ("refers_to", refers_to))]  # pandas rounds large ones
    marked = rows.join(kept, "digest", "left").select("url", "html", "digest", *ids)
    folder = new_run_dir(pages.sparkSession, "warc-packages")
    written = marked.mapInPandas(_packages(folder, max_bytes), "package string, records long")
    return stored(written, "warc-manifest")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for batch in batches:
        for uri in batch["package"]:
            system, path = fs.FileSystem.from_uri(uri)
            with system.open_input_file(path) as file:
                members = zip_members(file, file.size())
                at = stored_range(file, members[INDEX])
                file.seek(at)
                index = [json.loads(x) for x in file.read(members[INDEX].size).splitlines()]
                start, first, found = stored_range(file, members[RECORDS]), 0, []
                while first < len(index):
                    # Neighbouring records are fetched by one request.
                    last, begin = first, index[first]["offset"]
                    while last + 1 < len(index) and index[last + 1]["offset"] - begin < _READ_BYTES:
                        last += 1
                    file.seek(start + begin)
                    part = file.read(index[last]["offset"] + index[last]["length"] - begin)
                    for x in index[first:last + 1]:
                        found.append(parse_record(part[x["offset"] - begin:x["offset"] - begin + x["length"]]))
                        found[-1].pop("payload")
                    first = last + 1
            rows = pd.DataFrame(found, columns=columns, dtype=object)
            yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_packages(packages: DataFrame) -> DataFrame:
    """One row per record of the packages, from its headers and its checked payload."""
    spread = packages.select("package").repartition(max(1, min(packages.count(), 10_000)))
    return spread.mapInPandas(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archive(spark, folder: str) -> DataFrame:
    """Archive all pages, then list every record as the archives hold it."""
    return read_packages(write_packages(table(spark, folder, "pages")))
