"""Exact token counts for texts of any length."""

from __future__ import annotations

import os
import unicodedata
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.bpe import tokenizer_folder
from immolake.llm.common import read_table
from immolake.llm.word_pieces import PieceEncoder

TOKENIZER = "byte_bpe_50k.json"
# Texts above CHUNK_CHARS are counted in overlapping chunks.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512


def _is_cut(text: str, at: int) -> bool:
    """Tokens end at ``at`` whatever surrounds it.

    Either a word starts there after a lone space, or a letter is followed by a mark:
    no piece of the split pattern holds a letter and then something else.
    """
    if at >= 2 and text[at - 1] == " ":
        return not text[at].isspace() and not text[at - 2].isspace()
    return at >= 1 and text[at - 1].isalpha() and unicodedata.category(text[at])[0] in "PS"


def count_huge(text: str, encode, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text`` from overlapping chunks.

    ``encode`` gives the (start, end) character offsets of a text's tokens.  Two
    neighbouring chunks are spliced at a place in their overlap where both start
    a token and a word starts after a lone space.  Without such a place the
    overlap doubles; when it covers the whole left chunk, that chunk is encoded again
    at twice its length, so even a text without such places takes linear time.
    """
    total, start, wide = 0, 0, overlap
    left = [s for s, _ in encode(text[:chunk])]
    end = min(chunk, len(text))
    while end < len(text):
        while True:
            begin = max(start, end - wide)
            if begin == start:  # the overlap covers the whole left chunk: encode both as one
                end = min(len(text), start + 2 * (end - start))
                left, wide = [start + s for s, _ in encode(text[start:end])], overlap
                break
            # a chunk's own first and last word may be cut, so its edges don't count
            places = {at for at in left[bisect_left(left, begin + 2):] if at < end - 1 and _is_cut(text, at)}
            if not places:  # nothing to splice at, so the next chunk needn't be encoded yet
                wide *= 2
                continue
            stop = min(len(text), begin + max(chunk, 2 * wide))
            right = [begin + s for s, _ in encode(text[begin:stop])]
            cut = max(places.intersection(right[1:]), default=None)
            if cut is None:
                wide *= 2
                continue
            total += bisect_left(left, cut)
            left = right[bisect_left(right, cut):]
            start, end, wide = cut, stop, overlap
            break
    return total + len(left)


def add_token_counts(docs: DataFrame, folder: str | None = None, name: str = TOKENIZER) -> DataFrame:
    """(doc_id, text, n_tokens) for every row of ``docs``: the library's tokens of its whole text.

    Null and empty texts have no tokens; repeated rows are counted each.
    """
    path = os.path.join(tokenizer_folder(folder), name)

    def run(batches):
        encoder = PieceEncoder(path)

        def offsets(text):
            return encoder.tokenizer.encode(text, add_special_tokens=False).offsets

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            short = encoder.encode(t for t in texts if len(t) <= CHUNK_CHARS)
            counts = [len(next(short)) // 4 if len(t) <= CHUNK_CHARS else count_huge(t, offsets) for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())],
                                             names=["doc_id", "text", "n_tokens"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, n_tokens long")


def count_tokens(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens per document, and whether it has more than ``limit`` tokens."""
    return add_token_counts(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
