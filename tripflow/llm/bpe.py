"""Byte-pair encoding and decoding with a public byte-level vocabulary.

A text is split into words by the vocabulary's rule, and each distinct word is
encoded once. A task encodes the distinct words of its texts together. An index maps each
mergeable pair of symbols to all its positions in those words; the pairs'
ranks are taken in ascending order, every position of a rank is merged at
once, and the lists of the neighbouring pairs are updated. A merge can only
create pairs of a later rank, so one ascending sweep gives what merging word
by word gives. Words already encoded are remembered, up to a fixed number.

Token ids travel packed: four bytes each, little-endian and unsigned.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import free_name

CHUNK_CHARS = 4_000_000  # text held as separate words at a time
REMEMBERED_WORDS = 250_000
DECODED_ROWS = 1_000  # decoded together
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# The byte-level splitting rule, for Latin text alone; other text goes through the library's splitter.
LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+", re.ASCII)
LATIN = re.compile(rf"[\x00-\x7F{LETTERS}\u2010-\u2027\u2030-\u205E]*")
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


class PairMerger:
    """The merge table of a vocabulary, applied to many words at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.left = np.array([vocabulary[a] for a, _ in pairs], dtype=np.int64)
        self.right = np.array([vocabulary[b] for _, b in pairs], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        keys = self.left << 32 | self.right
        self.ranks = np.argsort(keys)
        self.keys = np.append(keys[self.ranks], 2**63 - 1)  # the last one ends every search inside the table
        self.symbols = np.full(0x400, -1, dtype=np.int64)
        for token, number in vocabulary.items():
            if len(token) == 1:
                self.symbols[ord(token)] = number

    def encode(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word, given in the vocabulary's one-character-per-byte spelling."""
        if not words:
            return []
        # Code point 0 separates the words; it stands for no byte, and its symbol -1 never merges.
        points = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), dtype=np.uint32)
        symbols = self.symbols[points]
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            # Symbols below zero give negative keys, which the table does not have.
            keys = symbols[positions] << 32 | symbols[after[positions]]
            found = np.searchsorted(self.keys, keys)
            known = np.flatnonzero(self.keys[found] == keys)
            if not len(known):
                return
            positions, ranks = positions[known], self.ranks[found[known]]
            if len(known) > 1:
                order = np.argsort(ranks, kind="stable")
                positions, ranks = positions[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
            for low, high in zip(cuts, [*cuts[1:], len(ranks)], strict=True):
                rank = int(ranks[low])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(positions[low:high])

        add(np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            gone = after[at]
            # A listed pair is gone when one of its symbols has been merged since.
            valid = (symbols[at] == self.left[rank]) & (symbols[gone] == self.right[rank])
            at = at[valid]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                # In a run such as "aaaa" every second pair starts a merge.
                at = np.sort(at)
                chained = np.concatenate(([False], after[at[:-1]] == at[1:]))
                run = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            gone = after[at]
            merged = self.merged[rank]
            symbols[at] = merged
            symbols[gone] = -2
            follower = after[gone]
            after[at] = follower
            before[follower] = at
            leader = before[at]
            add(np.concatenate((leader[symbols[leader] != merged], at)))
        ends = np.flatnonzero(points == 0)
        live = symbols >= 0
        counts = np.cumsum(live)[ends] * 4
        packed = symbols[live].astype("<u4").tobytes()
        return [packed[low:high] for low, high in zip(counts.tolist(), counts[1:].tolist(), strict=False)]


# Printable bytes are spelt as themselves, the others as the code points from 256 on, in order.
BYTE_OF = {chr(b): b for b in PRINTABLE}
BYTE_OF |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(PRINTABLE))}
SPELLING = {b: c for c, b in BYTE_OF.items()}


def joined(pieces: pa.Array, indices: pa.Array, offsets: np.ndarray) -> pa.Array:
    """The ``pieces`` that ``indices`` names, put together from each of the ``offsets`` into ``indices`` to the next."""
    taken = pieces.take(indices)
    _, ends, data = taken.buffers()
    ends = np.frombuffer(ends, np.int32)[taken.offset :] if len(taken) else np.zeros(1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets]), data or pa.py_buffer(b"")])


class Decoder:
    """Turns packed ids back into text."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        vocabulary, added = content["model"]["vocab"], content.get("added_tokens", [])
        pieces: list[bytes] = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in added)]))
        for token, number in vocabulary.items():
            pieces[number] = bytes(BYTE_OF[c] for c in token) if all(c in BYTE_OF for c in token) else token.encode()
        for token in added:
            pieces[token["id"]] = token["content"].encode()
        self.pieces = pa.array(pieces, pa.binary())

    def decode(self, packed: pa.Array) -> pa.Array:
        """The text of each row of packed ids; invalid UTF-8 becomes U+FFFD, and null an empty text."""
        out: list[pa.Array] = [pa.array([], pa.string())]
        for start in range(0, len(packed), DECODED_ROWS):
            rows = [ids or b"" for ids in packed[start : start + DECODED_ROWS].to_pylist()]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in rows)])
            texts = joined(self.pieces, pa.array(np.frombuffer(b"".join(rows), "<u4")), offsets)
            try:
                out.append(texts.cast(pa.string()))
            except pa.ArrowInvalid:
                out.append(pa.array([text.decode(errors="replace") for text in texts.to_pylist()], pa.string()))
        return pa.concat_arrays(out)


class Encoder:
    """Encodes with one vocabulary file's content (a JSON byte-level BPE model)."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        content = json.loads(definition)
        if content.get("normalizer") or content["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level vocabularies without a normalizer are supported")
        added = content.get("added_tokens", [])
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that take in neighbouring text are not supported")
        self.merger = PairMerger(content["model"]["vocab"], content["model"]["merges"])
        self.split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in added}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(longest_first)})") if added else None
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        """The words of a text, which are encoded independently of each other."""
        if self.added_pattern and self.added_pattern.search(text):
            parts = enumerate(self.added_pattern.split(text))
            return [word for i, part in parts for word in ([part] if i % 2 else self._split(part))]
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        if LATIN.fullmatch(text):
            return LATIN_WORDS.findall(text)
        return [text[start:end] for _, (start, end) in self.split(text)]

    def _learn(self, words: list[str]) -> None:
        """Encodes words not met before, in the vocabulary's spelling of one character per byte."""
        spelt = [word.encode().decode("latin-1").translate(SPELLING) for word in words]
        self.known.update(zip(words, self.merger.encode(spelt), strict=True))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each text; none for null. Only a chunk of the texts is taken apart at a time."""
        out: list[bytes] = []
        at = 0
        while at < len(texts):
            chunk, size = [], 0
            while at < len(texts) and size <= CHUNK_CHARS:
                text = texts[at].as_py() or ""
                size += len(text)
                chunk.append(self._words(text))
                at += 1
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            self.known.update(self.added)
            self._learn([word for word in set().union(*chunk) if word not in self.known])
            out += [b"".join([self.known[word] for word in words]) for words in chunk]
        return pa.array(out, pa.binary())


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(
    documents: DataFrame, definition: str, text_column: str = "text", ids_column: str = "token_ids", decoded_column: str | None = None
) -> DataFrame:
    """``documents`` with the packed token ids of ``text_column`` in ``ids_column``.

    With ``decoded_column`` the ids are also decoded again, in the same task; it
    equals the text unless the vocabulary loses something. ``definition`` is the
    content of the vocabulary file, sent to the executors once. Null and empty
    texts get no ids (an empty binary) and decode to an empty text. Columns already
    called so are replaced. Rows are independent: repeated rows give repeated results.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        decoder = Decoder(shared.value) if decoded_column else None
        for texts in batches:
            ids = encoder.encode(texts)
            back = decoder.decode(ids) if decoder else pa.nulls(len(ids), pa.string())
            yield pa.StructArray.from_arrays([ids, back], names=["ids", "decoded"])

    coded = free_name(documents, "coded")
    out = documents.withColumn(coded, F.arrow_udf(run, "ids binary, decoded string")(F.col(text_column).cast("string")))
    columns = {ids_column: F.col(f"{coded}.ids")} | ({decoded_column: F.col(f"{coded}.decoded")} if decoded_column else {})
    return out.withColumns(columns).drop(coded)


def decode(encoded: DataFrame, definition: str, ids_column: str = "token_ids", text_column: str = "text") -> DataFrame:
    """``encoded`` with the text of its packed ids, special tokens included; invalid UTF-8 becomes U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(shared.value)
        for packed in batches:
            yield decoder.decode(packed)

    return encoded.withColumn(text_column, F.arrow_udf(run, "string")(F.col(ids_column)))
