"""Cached byte-level encoding: each distinct space-delimited piece of text is encoded once.

A byte-level BPE tokenizer with the usual word pattern never lets a token
cross from a non-space character into a following space.  A text can thus be
cut before such spaces, and the ids of the pieces joined give the ids of the
text.  Natural text repeats its pieces, so a worker encodes far fewer
characters than it reads.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

# White space on which Python and the tokenizers' patterns disagree.
_ODD_SPACE = "[\x1c-\x1f\x85]"
# Pieces as the word pattern sees them: a word with at most one leading space,
# or white space (leaving its last character to the word that follows).
_PIECE = re.compile(r" ?\S+|\s+(?!\S)|\s+")

# Letters and signs on whose kind all versions of Unicode agree.  The apostrophe is
# missing, since the word pattern treats contractions apart.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481\u048a-\u0513\u3041-\u3096\u4e00-\u9fa5\uac00-\ud7a3"
_SIGNS = r"!-&(-/:-@\[-`{-~"
_PLAIN = re.compile(f" ?[{_LETTERS}{_SIGNS}0-9]+(?:\n[{_LETTERS}{_SIGNS}0-9]+)*")
_WORD = re.compile(f" ?[{_LETTERS}]+")
# What the word pattern finds in a plain piece.
_RUN = re.compile(f" ?[{_LETTERS}]+| ?[{_SIGNS}]+| ?[0-9]+|\n")
# Stands for pieces that can't be encoded alone; joining it to ids fails on purpose.
_UNSAFE = None

Encode = Callable[[list[str]], Iterable[Iterable[int]]]


class _Asked(dict):
    """Ids of pieces, each encoded when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes | None]) -> None:
        self._encode = encode

    def __missing__(self, piece: str) -> bytes | None:
        ids = self[piece] = self._encode(piece)
        return ids


class PieceCache:
    """Ids of texts as little-endian unsigned 32-bit bytes, encoding each piece once.

    ``encode`` turns a list of strings into one sequence of ids each.  New
    pieces go through it in batches, or one by one through ``encode_piece``,
    which gives the bytes of a piece's ids.  Texts holding one of ``whole`` (special tokens) or white space the
    piece split can't treat exactly are encoded as a whole.  The cache is
    emptied once its pieces pass ``max_chars`` characters, so a worker's
    memory stays bounded.
    """

    def __init__(self, encode: Encode, encode_piece: Callable[[str], bytes] | None = None,
                 whole: tuple[str, ...] = (), splittable: bool = True,
                 max_chars: int = 8_000_000) -> None:
        self._encode = encode
        self._encode_piece = encode_piece
        self._whole = whole
        self._odd = re.compile("|".join([_ODD_SPACE, *map(re.escape, whole)])).search
        self._splittable = splittable and not any(" " in w for w in whole)
        self._max_chars = max_chars
        self._words: dict[str, bytes | None] = _Asked(self._word) if encode_piece else {}
        self._heads: dict[str, bytes | None] = _Asked(self._head) if encode_piece else {}
        self._pieces: dict[str, bytes] = {}
        self._chars = 0

    def _word(self, word: str) -> bytes | None:
        """The ids of a word that follows a space; beside further white space it is unsafe."""
        self._chars += len(word)
        if not _PLAIN.fullmatch(word) and (not word or word != word.strip() or self._odd(word)):
            return _UNSAFE
        return self._encode_piece(" " + word)

    def _head(self, head: str) -> bytes | None:
        """The ids of what a text begins with."""
        self._chars += len(head)
        return _UNSAFE if head != head.rstrip() or self._odd(head) else self._encode_piece(head)

    def _learn(self, cache: dict[str, bytes | None], pieces: set[str], prefix: str) -> None:
        """Cache the ids of new pieces; those beside further white space are unsafe."""
        new = list(pieces.difference(cache))
        # Odd pieces are rare: look for them one by one only if there are any.
        if self._odd(" ".join(new)):
            cache.update((p, _UNSAFE) for p in new if self._odd(p))
        trim = str.strip if prefix else str.rstrip
        cache.update((p, _UNSAFE) for p in new if p != trim(p) or (prefix and not p))
        new = [p for p in new if p not in cache]
        if new:
            cache.update(zip(new, (array("I", ids).tobytes() for ids in self._encode([prefix + p for p in new]))))
        self._chars += sum(map(len, new))

    def _joined(self, parts: list[str]) -> bytes | None:
        """Ids of a text cut at its spaces, or nothing if a piece is new or unsafe."""
        try:
            head = self._heads[parts[0]]
            return head + b"".join(map(self._words.__getitem__, parts[1:]))
        except (KeyError, TypeError):
            return None

    def _exact(self, text: str) -> bytes:
        if not self._splittable or self._odd(text):
            return array("I", next(iter(self._encode([text])))).tobytes()
        pieces = _PIECE.findall(text)
        new = list(set(pieces).difference(self._pieces))
        for piece, ids in zip(new, self._encode(new) if new else ()):
            self._pieces[piece] = array("I", ids).tobytes()
            self._chars += len(piece)
        return b"".join(map(self._pieces.__getitem__, pieces))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; NULL counts as empty."""
        if self._chars > self._max_chars:
            self._words.clear()
            self._heads.clear()
            self._pieces.clear()
            self._chars = 0
        out = [b""] * len(texts)
        waiting: list[tuple[int, list[str]]] = []
        for i, text in enumerate(texts):
            if text and self._splittable and not any(map(text.__contains__, self._whole)):
                parts = text.split(" ")
                ids = self._joined(parts)
                if ids is None:
                    waiting.append((i, parts))
                else:
                    out[i] = ids
            elif text:
                out[i] = self._exact(text)
        self._learn(self._heads, {parts[0] for _, parts in waiting}, "")
        self._learn(self._words, set().union(*(parts[1:] for _, parts in waiting)), " ")
        for i, parts in waiting:
            ids = self._joined(parts)
            out[i] = self._exact(texts[i]) if ids is None else ids
        return out


def _splits_before_spaces(spec: dict) -> bool:
    pre = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True) and not pre.get("add_prefix_space", True))


def _byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b) if b in visible else chr(next(spare)) for b in range(256))


_ENCODERS: dict[str, PieceCache] = {}


def library_encoder(tokenizer_file: str) -> PieceCache:
    """The tokenizers library's encoder for a tokenizer file, without special tokens.

    One encoder per file and worker process, so its cache serves every task
    the process runs.
    """
    if tokenizer_file not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spec = json.loads(tokenizer.to_str())

        def encode(texts: list[str]) -> Iterable[list[int]]:
            return (e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False))

        tokenize, letters = tokenizer.model.tokenize, _byte_letters()

        def encode_run(run: str) -> bytes:
            return array("I", [t.id for t in tokenize(charmap_decode(run.encode(), "strict", letters)[0])]).tobytes()

        known_run = lru_cache(maxsize=1 << 16)(encode_run)

        def encode_piece(piece: str) -> bytes:
            """Gives the runs of a plain piece to the library's merges, and any other piece to all its steps."""
            if _WORD.fullmatch(piece):
                return encode_run(piece)
            if not _PLAIN.fullmatch(piece):
                return array("I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
            return b"".join(map(known_run, _RUN.findall(piece)))

        _ENCODERS[tokenizer_file] = PieceCache(
            encode, encode_piece, tuple(t["content"] for t in spec["added_tokens"]), _splits_before_spaces(spec))
    return _ENCODERS[tokenizer_file]


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after the other, for one gather."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def text_slices(texts: list[str | None], max_chars: int = 4_000_000) -> Iterable[slice]:
    """Consecutive slices of a batch holding about ``max_chars`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= max_chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
