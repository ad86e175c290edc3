"""Byte-pair encoding by backtracking, and decoding by an offset table.

Merging pairs step by step is not needed to find a word's tokens.  A sequence
of tokens is the one merging would give exactly when every neighbouring pair
is compatible: merging their joined text would leave that border in place.
The encoder therefore takes the longest token at each place, found for all
places by one Aho-Corasick pass, and steps back to shorter tokens where a pair
is not compatible.  Places already given up are marked, so work stays linear.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.pieces import PieceCache, ragged_positions, text_slices

# The word pattern of byte-level tokenizers: contractions, then words, numbers
# and other marks with at most one leading space, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the
    letters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class BacktrackingBPE:
    """Encoder and decoder for a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        import ahocorasick
        import regex

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        model, pre = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE without normalisation or prefix space is supported")
        vocabulary = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        letters = byte_letters()
        # Tokens are numbered by the rank of the merge that makes them, bytes first.
        rank = {letter: i for i, letter in enumerate(letters)}
        self._parts = [(i, i) for i in range(256)]
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = (rank[left], rank[right])
            if left + right not in rank:
                rank[left + right] = len(self._parts)
                self._parts.append(pair)
            self._merged[pair] = rank[left + right]
        self._id = [0] * len(self._parts)
        self._length = [0] * len(self._parts)
        self._shorter = [-1] * len(self._parts)
        self._tokens = ahocorasick.Automaton()
        for token, i in rank.items():
            self._id[i], self._length[i] = vocabulary[token], len(token)
            self._tokens.add_word(token, i)
            for n in range(len(token) - 1, 0, -1):
                if token[:n] in rank:
                    self._shorter[i] = rank[token[:n]]
                    break
        self._tokens.make_automaton()
        self._letters = dict(enumerate(letters))
        self._words = regex.compile(WORDS)
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._compatible: dict[tuple[int, int], bool] = {}
        self.encode = PieceCache(self._encode_all, whole=tuple(self._special))
        # Decoding: all token texts in one array, and where each one starts.
        byte = {letter: b for b, letter in enumerate(letters)}
        texts = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items() if all(c in byte for c in token)}
        texts |= {i: text.encode() for text, i in self._special.items()}
        sizes = np.array([len(texts.get(i, b"")) for i in range(max(texts) + 1)])
        self._text = np.frombuffer(b"".join(texts.get(i, b"") for i in range(len(sizes))), np.uint8)
        self._size, self._start = sizes, np.cumsum(sizes) - sizes

    def _pair_holds(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens leaves the border between them.

        Undoes the later merge of the two sides, again and again, and looks for
        a merge across the border that would have come before.
        """
        known = self._compatible.get((left, right))
        if known is not None:
            return known
        a, b, limit, holds = left, right, len(self._parts), True
        while True:
            across = self._merged.get((a, b))
            if across is not None and across < limit:
                holds = False
                break
            if max(a, b) < 256:  # two single bytes: nothing left to undo
                break
            # On equal rank the right side is undone first: merges run from left to right.
            if a > b:
                limit, a = a, self._parts[a][1]
            else:
                limit, b = b + 1, self._parts[b][0]
        if len(self._compatible) > 2_000_000:
            self._compatible.clear()
        self._compatible[left, right] = holds
        return holds

    def _encode_word(self, word: str) -> list[int]:
        """Merge ranks of the tokens of one word, given in byte letters."""
        longest = [0] * len(word)
        for last, token in self._tokens.iter(word):  # longer tokens from a place end later
            longest[last + 1 - self._length[token]] = token
        open_place = [True] * (len(word) + 1)
        tokens: list[int] = []
        place, token = 0, longest[0]
        while place < len(word):
            end = place + self._length[token]
            if open_place[end] and (not tokens or self._pair_holds(tokens[-1], token)):
                tokens.append(token)
                place = end
                token = longest[place] if place < len(word) else -1
            elif self._shorter[token] >= 0:
                token = self._shorter[token]
            else:
                open_place[place] = False
                token = tokens.pop()
                place -= self._length[token]
        return tokens

    def _encode_plain(self, text: str) -> list[int]:
        return [self._id[t] for word in self._words.findall(text)
                for t in self._encode_word(word.encode().decode("latin-1").translate(self._letters))]

    def _encode_all(self, texts: list[str]) -> Iterator[list[int]]:
        for text in texts:
            if not any(s in text for s in self._special):
                yield self._encode_plain(text)
            else:
                ids: list[int] = []
                for part in self._at_special.split(text):
                    ids += [self._special[part]] if part in self._special else self._encode_plain(part)
                yield ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, special tokens included."""
        ids = ids.astype(np.int64)
        at = ragged_positions(self._start[ids], self._size[ids])
        return self._text[at].tobytes().decode("utf-8", "replace")


_CODECS: dict[str, BacktrackingBPE] = {}


def codec(tokenizer_file: str) -> BacktrackingBPE:
    """The codec of a tokenizer file, built once per worker process."""
    if tokenizer_file not in _CODECS:
        _CODECS[tokenizer_file] = BacktrackingBPE(tokenizer_file)
    return _CODECS[tokenizer_file]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids)`` of ``docs(doc_id, text)``: ids as little-endian unsigned 32-bit bytes.

    NULL text counts as empty and gives no ids.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_slices(texts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], pa.array(bpe.encode(texts[part]), pa.binary())],
                    ["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, _keyed(docs, "ids binary"))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, text)`` of the table that ``encode_documents`` returns."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer_file)
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(ids, "<u4")) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, _keyed(encoded, "ids binary, text string"))


def _keyed(docs: DataFrame, more: str) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {more}"


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Digests of the ids of ``docs(doc_id, text)`` and of the text decoded from them.

    Returns ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: SHA-256 of the
    decimal ids joined by commas, and of the decoded text in UTF-8.  Encoding
    and decoding share a worker, so its tables are held once.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer_file)
        decimal = [str(i) for i in range(1 << 16)]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_slices(texts):
                counts, digests, decoded = [], [], []
                for raw in bpe.encode(texts[part]):
                    ids = np.frombuffer(raw, "<u4")
                    joined = ",".join([decimal[i] if i < 1 << 16 else str(i) for i in ids.tolist()])
                    counts.append(len(ids))
                    digests.append(hashlib.sha256(joined.encode()).hexdigest())
                    decoded.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], pa.array(counts, pa.int64()),
                     pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        digest, _keyed(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string"))
