"""Token ids in compressed files that give out single documents.

A file holds independent zstandard frames and ends with two skippable frames,
which ordinary zstandard readers pass over:

- the document table: per document its id, the ids before it in the file, its
  number of ids and the frame it lies in;
- the seek table of the seekable zstandard format: per frame its compressed and
  its decompressed size and a checksum of the decompressed bytes.

A reader loads the two tables, then only the frames of the documents it wants.
"""

from __future__ import annotations

import io
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.llm.bpe import tokenizer_folder
from immolake.llm.common import Scratch, read_table
from immolake.llm.token_counts import TOKENIZER
from immolake.llm.word_pieces import PieceEncoder

END_ID = 0
FRAME_BYTES = 1024 * 1024
# Numbers of the seekable zstandard format.
SKIPPABLE_DOCUMENTS, SKIPPABLE_SEEK, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
DOCUMENT = np.dtype([("doc_id", "<i8"), ("start", "<u8"), ("n_tokens", "<u8"), ("frame", "<u4")])
FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_tokens(out, documents: Iterable[tuple[int, bytes]], frame_bytes: int = FRAME_BYTES) -> int:
    """Write (doc_id, packed ids) in their order to the binary file ``out``; the number of ids.

    A document starts a new frame when the present one is full; a document larger
    than a frame goes on in the next ones.
    """
    squeeze = zstandard.ZstdCompressor(level=1)
    frames, rows, total, open_ = [], [], 0, bytearray()

    def close(data: bytes) -> None:
        packed = squeeze.compress(data)
        out.write(packed)
        frames.append((len(packed), len(data), _checksum(data)))

    for doc_id, ids in documents:
        if len(open_) >= frame_bytes:
            close(bytes(open_))
            open_.clear()
        rows.append((doc_id, total, len(ids) // 4, len(frames)))
        total += len(ids) // 4
        open_ += ids
        while len(open_) > 2 * frame_bytes:
            close(bytes(open_[:frame_bytes]))
            del open_[:frame_bytes]
    if open_:
        close(bytes(open_))
    table = zstandard.ZstdCompressor(level=3).compress(np.array(rows, dtype=DOCUMENT).tobytes())
    out.write(struct.pack("<II", SKIPPABLE_DOCUMENTS, len(table)) + table)
    seek = np.array(frames, dtype=FRAME).tobytes() + struct.pack("<IBI", len(frames), HAS_CHECKSUMS, SEEKABLE)
    out.write(struct.pack("<II", SKIPPABLE_SEEK, len(seek)) + seek)
    return total


class TokenFile:
    """Reads documents of one file; ``file`` is open for reading at any place."""

    def __init__(self, file):
        self.file = file
        file.seek(0, io.SEEK_END)
        end = file.tell()
        file.seek(end - 9)
        count, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file")
        seek_at = end - 9 - count * FRAME.itemsize
        file.seek(seek_at)
        self.frames = np.frombuffer(file.read(count * FRAME.itemsize), dtype=FRAME)
        self.places = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype="i8")])
        file.seek(int(self.places[-1]) + 8)
        table = zstandard.ZstdDecompressor().decompressobj().decompress(file.read(seek_at - 16 - int(self.places[-1])))
        self.documents = np.frombuffer(table, dtype=DOCUMENT)
        # ids before each frame, to find a document's place in its first frame
        self.before = np.concatenate([[0], np.cumsum(self.frames["size"], dtype="i8")]) // 4
        self._last = (-1, b"")

    def _frame(self, k: int) -> bytes:
        if self._last[0] != k:
            self.file.seek(int(self.places[k]))
            data = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.frames["packed"][k])),
                                                           max_output_size=int(self.frames["size"][k]))
            if _checksum(data) != self.frames["checksum"][k]:
                raise ValueError(f"frame {k} is damaged")
            self._last = (k, data)
        return self._last[1]

    def ids(self, row: int) -> bytes:
        """Packed ids of the document in that row of the document table."""
        _, start, n, k = self.documents[row].tolist()
        at, left, parts = 4 * (start - int(self.before[k])), 4 * n, []
        while left:
            part = self._frame(k)[at:at + left]
            parts.append(part)
            left, at, k = left - len(part), max(0, at - int(self.frames["size"][k])), k + 1
        return b"".join(parts)


def write_token_files(docs: DataFrame, target: str, folder: str | None = None, name: str = TOKENIZER) -> DataFrame:
    """Encode ``docs`` and write them to files below ``target`` in ascending doc_id order.

    Returns a row per written file: its path, its place in that order and its
    number of ids.  Each document ends with the id ``END_ID``; a null text has
    that id only.  Rows without a doc_id are left out: nothing could ask for
    them.  A repeated task writes a file of its own and only the file of the
    task that succeeded is listed.
    """
    path = os.path.join(tokenizer_folder(folder), name)
    end = struct.pack("<I", END_ID)

    def run(batches):
        encoder = PieceEncoder(path)

        def documents() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                texts = encoder.encode(t or "" for t in batch.column(1).to_pylist())
                for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                    yield doc_id, ids + end

        task = TaskContext.get()
        files, root = pafs.FileSystem.from_uri(target)
        files.create_dir(root)
        file = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.zst"
        with files.open_output_stream(f"{root}/{file}", compression=None) as out:
            total = write_tokens(out, documents())
        yield pa.RecordBatch.from_pydict({"file": [f"{target}/{file}"], "part": [task.partitionId()], "n_ids": [total]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(run, "file string, part long, n_ids long")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in ``files``, as ``write_token_files`` lists them; ``start``
    counts the ids of all documents before it."""
    def run(batches):
        for batch in batches:
            for file, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, path = pafs.FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    tokens = TokenFile(source)
                    for at in range(0, len(tokens.documents), 1000):
                        rows = tokens.documents[at:at + 1000]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": rows["doc_id"], "start": rows["start"].astype("i8") + first,
                            "ids": pa.array([tokens.ids(at + k) for k in range(len(rows))], pa.binary())})

    # one row per file, so a single task can add them up
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("first"))
    return starts.repartition("file").mapInArrow(run, "doc_id long, start long, ids binary")


def write_and_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids to token files, then report each document as read back from them."""
    scratch = Scratch(spark, "token-files")
    files = scratch.keep(write_token_files(read_table(spark, sf_dir, "documents"), scratch.path("tokens")), "files")
    return read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
