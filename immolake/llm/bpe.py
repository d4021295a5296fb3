"""Byte-level BPE encoding and decoding with a rank file of the tiktoken library."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.common import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
# Whatever surrounds it, the split pattern always cuts before a lone space
# between two non-space characters.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
PIECE_CHARS = 65_536
BATCH_BYTES = 16 * 1024 * 1024


def tokenizer_folder(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Parts of about ``size`` characters, cut only at safe boundaries, so that their
    tokens joined are the tokens of the text."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def encoding(path: str):
    import tiktoken
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(text: str, path: str) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    enc = encoding(path)
    return b"".join(np.array(enc.encode_ordinary(p), dtype="<u4").tobytes() for p in pieces(text))


def decode_ids(ids: bytes, path: str) -> bytes:
    """The bytes the ids stand for; they need not be valid UTF-8."""
    return encoding(path).decode_bytes(np.frombuffer(ids, dtype="<u4").tolist())


def _add_binary(df: DataFrame, *steps: tuple) -> DataFrame:
    """Add a binary column for each of the ``steps`` (source, name, convert), in Arrow batches of bounded size.

    A step may read the column that the one before it made; all run in one Python worker.
    """
    def run(batches):
        for batch in batches:
            start, size, made = 0, 0, [[] for _ in steps]
            for i in range(batch.num_rows):
                row = {}
                for (source, name, convert), values in zip(steps, made):
                    value = row[source] if source in row else batch.column(source)[i].as_py()
                    row[name] = convert(value if value is not None else empty[source])
                    values.append(row[name])
                    size += len(row[name])
                if size >= BATCH_BYTES or i + 1 == batch.num_rows:
                    part = batch.slice(start, i + 1 - start)
                    yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(values, pa.binary()) for values in made)],
                                                     names=[*batch.schema.names, *(name for _, name, _ in steps)])
                    start, size, made = i + 1, 0, [[] for _ in steps]

    empty = {f.name: "" if f.dataType.simpleString() == "string" else b"" for f in df.schema.fields}
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInArrow(run, ", ".join([kept, *(f"`{name}` binary" for _, name, _ in steps)]))


def _encoding_step(folder: str | None, ranks: str) -> tuple:
    path = os.path.join(tokenizer_folder(folder), ranks)
    return "text", "ids", lambda text: encode_text(text, path)


def _decoding_step(folder: str | None, ranks: str) -> tuple:
    path = os.path.join(tokenizer_folder(folder), ranks)
    return "ids", "decoded", lambda ids: decode_ids(ids, path)


def encode(docs: DataFrame, folder: str | None = None, ranks: str = RANKS) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: the tokens of its whole text, packed as
    little-endian unsigned 32-bit integers.

    A null or empty text has no tokens.  Repeated rows give repeated results, other
    columns are ignored.  Texts longer than ``PIECE_CHARS`` are encoded in pieces.
    """
    return _add_binary(docs.select("doc_id", "text"), _encoding_step(folder, ranks)).select("doc_id", "ids")


def decode(tokens: DataFrame, folder: str | None = None, ranks: str = RANKS) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``ids``; no ids give no bytes."""
    return _add_binary(tokens, _decoding_step(folder, ranks))


def encode_and_decode(docs: DataFrame, folder: str | None = None, ranks: str = RANKS) -> DataFrame:
    """(doc_id, text, ids, decoded): :func:`encode` and :func:`decode` in one pass.

    One Python worker for each task then holds the ranks, not two.
    """
    return _add_binary(docs.select("doc_id", "text"), _encoding_step(folder, ranks), _decoding_step(folder, ranks))


def token_digests(docs: DataFrame, folder: str | None = None, with_tokens: bool = False) -> DataFrame:
    """Per document the number of tokens, and digests of its ids and of their decoded bytes.

    ``with_tokens`` adds the text and the ids themselves.
    """
    return encode_and_decode(docs, folder).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *(["text", "ids"] if with_tokens else []))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return token_digests(read_table(spark, sf_dir, "documents"))
