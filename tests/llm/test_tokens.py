"""Tokens, counts and token files against the tokenizer libraries."""

import hashlib
import io
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from immolake.llm import bpe, token_counts, token_files


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_bpe_round_trip(docs, odd_texts, tokenizers):
    enc = bpe.encoding(os.path.join(tokenizers, bpe.RANKS))
    for r in bpe.decode(bpe.encode(docs)).collect():
        text = odd_texts[r.doc_id] or ""
        assert bytes(r.ids) == packed(enc.encode_ordinary(text)) and bytes(r.decoded) == text.encode()


def test_digests_need_one_python_worker_for_each_task(docs, odd_texts, tokenizers):
    enc = bpe.encoding(os.path.join(tokenizers, bpe.RANKS))
    found = bpe.token_digests(docs, with_tokens=True)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    for r in found.collect():
        text = odd_texts[r.doc_id] or ""
        ids = packed(enc.encode_ordinary(text))
        assert (bytes(r.ids), r.n_tokens, r.text) == (ids, len(ids) // 4, odd_texts[r.doc_id])
        assert (r.ids_sha256, r.decoded_sha256) == (hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_long_texts_are_cut_at_safe_places(odd_texts, tokenizers):
    enc = bpe.encoding(os.path.join(tokenizers, bpe.RANKS))
    for text in filter(None, odd_texts):
        parts = list(bpe.pieces(text, 20))
        assert "".join(parts) == text
        assert [i for p in parts for i in enc.encode_ordinary(p)] == enc.encode_ordinary(text)


def test_counts_match_the_library(docs, odd_texts, tokenizers):
    library = Tokenizer.from_file(os.path.join(tokenizers, token_counts.TOKENIZER))

    def offsets(text):
        return library.encode(text, add_special_tokens=False).offsets

    want = {i: len(offsets(t or "")) for i, t in enumerate(odd_texts)}
    assert {r.doc_id: r.n_tokens for r in token_counts.add_token_counts(docs).collect()} == want
    for chunk, overlap in ((40, 8), (25, 20), (300, 10)):
        assert [token_counts.count_huge(t or "", offsets, chunk, overlap) for t in odd_texts] == list(want.values())


def test_texts_without_spaces_take_linear_time(tokenizers):
    """Made-up text in Chinese, once with full stops and once with none; no part is encoded more than a few times."""
    library = Tokenizer.from_file(os.path.join(tokenizers, token_counts.TOKENIZER))
    r = random.Random(1)
    stops = "".join(chr(r.randrange(0x4E00, 0x9000)) + "。" * (k % 12 == 0) for k in range(20_000))
    for text in (stops, stops.replace("。", "")):
        encoded = []

        def offsets(part):
            encoded.append(len(part))
            return library.encode(part, add_special_tokens=False).offsets

        assert token_counts.count_huge(text, offsets, 1000, 50) == len(library.encode(text, add_special_tokens=False).ids)
        assert sum(encoded) < 6 * len(text)


def test_token_files_give_back_every_document(spark, docs, odd_texts, tokenizers, tmp_path):
    library = Tokenizer.from_file(os.path.join(tokenizers, token_counts.TOKENIZER))
    files = spark.createDataFrame(token_files.write_token_files(docs, f"file://{tmp_path}/tokens").collect())
    start = 0
    for r in token_files.read_token_files(files).orderBy("doc_id").collect():
        ids = library.encode(odd_texts[r.doc_id] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (r.start, bytes(r.ids)) == (start, packed(ids))
        start += len(ids)


def test_a_damaged_frame_is_noticed_and_others_stay_readable():
    out = io.BytesIO()
    documents = [(k, bytes([k]) * 400) for k in range(10)]
    token_files.write_tokens(out, documents, frame_bytes=800)
    data = bytearray(out.getvalue())
    data[int(token_files.TokenFile(out).places[1]) - 1] ^= 1  # the last byte of the first frame
    file = token_files.TokenFile(io.BytesIO(bytes(data)))
    assert file.ids(9) == documents[9][1]
    with pytest.raises(Exception):
        file.ids(0)
