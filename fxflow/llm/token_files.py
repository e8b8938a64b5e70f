"""Token ids of a corpus in files that give any token or document without decoding the rest.

Documents are dealt to tasks by ranges of their ids.  Each task writes its documents in order into files of
directly addressable codes; a manifest, one row a file, says how many tokens stand before each.

A file holds the bytes ``TOKENS01``, the number of documents, for each document its id, whether it has one, and
where its tokens end, and then the codes of all tokens.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxflow.llm.addressable import Codes, encode
from fxflow.llm.common import stored, table, text_or_empty
from fxflow.llm.tokens import word_encoder, word_vocabulary
from fxflow.workspace import new_run_dir

_MAGIC = b"TOKENS01"
_READ_TOKENS = 1 << 20  # of neighbouring documents, decoded at once


class TokenFile:
    """One file of documents; reads only the byte ranges that it needs."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self._file = system.open_input_file(path)
        head = self._file.read_at(16, 0)
        if head[:8] != _MAGIC:
            raise ValueError(f"{uri} is not a token file")
        n = struct.unpack_from("<Q", head, 8)[0]
        directory = self._file.read_at(17 * n, 16)
        self.doc_ids = np.frombuffer(directory, "<i8", n)
        self.has_id = np.frombuffer(directory, np.bool_, n, 8 * n)
        self.ends = np.frombuffer(directory, "<u8", n, 9 * n).astype(np.int64)
        start = 16 + 17 * n
        self.tokens = Codes(lambda at, size: self._file.read_at(size, start + at))

    def __len__(self) -> int:
        return len(self.ends)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def document(self, place: int) -> np.ndarray:
        """The ids of the document at ``place``, counted from 0."""
        return self.tokens.run(int(self.ends[place - 1]) if place else 0, int(self.ends[place]))


def _file_bytes(doc_ids: list[int | None], ends: list[int], ids: bytes) -> bytes:
    return b"".join([
        _MAGIC, struct.pack("<Q", len(ends)), np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([d is not None for d in doc_ids], np.bool_).tobytes(), np.array(ends, "<u8").tobytes(),
        encode(np.frombuffer(ids, "<u4"))])


def _writer(folder: str, vocabulary: str, end_id: int, max_tokens: int):
    """A function for mapInArrow: writes texts into files and describes each file that is finished."""
    names = ["part", "place", "file", "documents", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(vocabulary), TaskContext.get().partitionId()
        end, place = struct.pack("<I", end_id), 0
        doc_ids, ends, ids = [], [], bytearray()

        def finished() -> pa.RecordBatch:
            # A repeated task writes under another name; only files named in the manifest are ever read.
            uri = f"{folder}/{uuid.uuid4().hex}.tokens"
            system, path = fs.FileSystem.from_uri(uri)
            system.create_dir(path.rsplit("/", 1)[0], recursive=True)
            with system.open_output_stream(path) as out:
                out.write(_file_bytes(doc_ids, ends, ids))
            return pa.RecordBatch.from_pydict(dict(zip(names, ([part], [place], [uri], [len(ends)], [ends[-1]]))))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids += encoder.encode(text.as_py()) + end
                doc_ids.append(doc_id.as_py())
                ends.append(len(ids) // 4)
                if ends[-1] >= max_tokens:
                    yield finished()
                    doc_ids, ends, ids, place = [], [], bytearray(), place + 1
        if ends:
            yield finished()
    return run


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, max_tokens: int = 1 << 24, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the token ids of every text, each followed by ``end_id``, in ascending order of document ids.

    Returns the manifest in the order of the files: ``file`` (URI), ``documents``, ``tokens`` and ``start``, the
    tokens in all files before it.  A null text is empty, so only its end id is written.  Rows without an id come
    first; rows that share an id, or have none, stand in the order in which they were read.  A file ends once it
    holds ``max_tokens``, so a task buffers that and one document.  An empty table gives an empty manifest.
    """
    # The row number deals rows that share an id, or have none, to several tasks.
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    folder = new_run_dir(docs.sparkSession, "token-files")
    files = stored(ordered.mapInArrow(_writer(folder, vocabulary, end_id, max_tokens),
                                      "part long, place long, file string, documents long, tokens long"), "token-manifest")
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.select("file", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            with TokenFile(uri) as file:
                first = 0
                while first < len(file):
                    begin = int(file.ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(file.ends, begin + _READ_TOKENS, "right")))
                    ends = file.ends[first:last] - begin
                    ids = file.tokens.run(begin, begin + int(ends[-1])).astype("<u4")
                    starts = np.append(0, ends[:-1])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.doc_ids[first:last], mask=~file.has_id[first:last]),
                        "start": start + begin + starts, "n_tokens": ends - starts,
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})
                    first = last


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (the tokens before it), ``n_tokens`` and ``ids``.

    ``ids`` are unsigned 32-bit numbers, lowest byte first.
    """
    files = manifest.select("file", "start")
    return files.repartition(max(1, min(files.count(), 10_000))).mapInArrow(
        _reader, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each document as the files hold it."""
    manifest = write_token_files(table(spark, folder, "documents"), word_vocabulary(), end_id=2)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
