"""Encoding with the tokenizers library, each distinct word once.

In natural text most words repeat, and the library spends its time on splitting
and merging.  For tokenizers that split bytes by the usual word pattern, a text
is cut at lone spaces and line breaks, where tokens always end; each distinct
piece is encoded by the library once and kept.  All other texts, and all other
tokenizers, go through the library whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Pieces kept per Python worker (about 200 bytes each) before starting anew.
KEPT_PIECES = 1_000_000
# Texts handled together, so that their new pieces go to the library in one call.
GROUP_TEXTS = 256
# Marks a piece that has no space before it.
GLUED = "\x01"
ENDINGS = ".,;:!?"
# New words given to the library in one call; longer calls take longer per word.
LINES = 128


@lru_cache(maxsize=2)
def tokenizer(path: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


class PieceEncoder:
    """Token ids of texts, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = tokenizer(path)
        spec = json.loads(self.tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not spec.get("normalizer"))
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.known: dict[str, bytes | None] = {}
        self.line_break = self._whole("\n")
        self.break_id = int(np.frombuffer(self.line_break, dtype="<u4")[0])

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces.  A word and the sign that ends it are separate tokens, so the word is
        encoded once for all its endings.  None marks a piece next to more white space."""
        ended, words = [], set()
        for piece in pieces:
            body = piece[1:] if piece[:1] == GLUED else piece
            if not body or body[0].isspace() or body[-1].isspace():
                self.known[piece] = self.line_break if piece == "\n" else None
            elif body[-1] in ENDINGS and body[:-1].isalpha():
                ended.append(piece)
                words.update((piece[:-1], GLUED + piece[-1]))
            else:
                words.add(piece)
        self._encode_lines([w for w in words if w not in self.known])
        for piece in ended:
            self.known[piece] = self.known[piece[:-1]] + self.known[GLUED + piece[-1]]

    def _encode_lines(self, words: list[str]) -> None:
        for at in range(0, len(words), LINES):
            part = words[at:at + LINES]
            packed = self._whole("\n".join(w[1:] if w[0] == GLUED else " " + w for w in part))
            start = 0
            breaks = np.flatnonzero(np.frombuffer(packed, dtype="<u4") == self.break_id) * 4
            for word, end in zip(part, [*breaks.tolist(), len(packed)]):
                self.known[word] = packed[start:end]
                start = end + 4

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        group: list[str] = []
        for text in texts:
            group.append(text)
            if len(group) == GROUP_TEXTS:
                yield from self._group(group)
                group = []
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        cut = [(GLUED + t.replace("\n", " \n " + GLUED)).split(" ") if self.by_piece and GLUED not in t
               and not any(a in t for a in self.added) else None for t in texts]
        known = self.known
        new = {p for parts in cut if parts for p in parts if p not in known}
        if len(known) + len(new) > KEPT_PIECES:
            known.clear()
            new = {p for parts in cut if parts for p in parts}
        if new:
            self._learn(new)
        for text, parts in zip(texts, cut):
            ids = [known[p] for p in parts] if parts else [None]
            yield self._whole(text) if None in ids else b"".join(ids)
