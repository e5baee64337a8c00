"""Encoding texts into the pieces of a SentencePiece BPE model, with the bytes each piece came from.

A text is first normalised: at every position the longest prefix found in the model's compiled
character map is replaced, anything else is kept, and for every resulting character the place in the
source is recorded.  Pieces are then formed in the normalised text, and their ends, looked up in that
record, are byte positions in the source.  Decoding turns piece numbers back into the normalised text.

Pieces never join two neighbouring characters that are not neighbours in any piece of the vocabulary.
So texts are cut there, and the pieces of short stretches are remembered.  Memory grows with the longest
stretch without such a place, not with the text.

Null and empty texts have no pieces.  Rows keep their columns' order and may repeat.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.llm.corpus import corpus_table, small_batches

MODEL = "piece_bpe_32k.model"
SPACE = "▁"          # stands for a space in pieces
MEMORY_STRETCHES = 300_000
LONGEST_KEPT = 40         # characters of a remembered stretch
BATCH_CHARS = 2_000_000   # text encoded before its rows are handed on
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


class CharacterMap:
    """A compiled character map: a double-array trie over byte strings, then their replacements.

    Every unit of the trie is a 32-bit number: a label (low byte and highest bit), whether a value
    hangs below it (bit 8), and the distance to its children (from bit 10, times 256 if bit 9 is set).
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length and replacement of the longest mapped prefix of ``data[at:]``; (0, b"") if there is none."""
        found = 0, b""
        if not self.units:
            return found
        unit = self.units[0]
        node = self._children(unit)
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[start:self.texts.index(b"\0", start)]
        return found

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


def utf8_lengths(text: str) -> np.ndarray:
    """Bytes that each character of the text takes."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)


def stretch_pattern(joints: set[str]) -> str:
    """A pattern for stretches that no piece crosses: space signs and a run of characters that pieces
    may join, directly or over others.  ``joints`` are all pairs of neighbours in pieces."""
    if any(right == SPACE != left for left, right in joints):
        return "(?s:.+)"
    family: dict[str, set[str]] = {}
    for left, right in joints:
        if left != SPACE:
            a, b = family.setdefault(left, {left}), family.setdefault(right, {right})
            if a is not b:
                a, b = sorted((a, b), key=len)
                b |= a
                family.update(dict.fromkeys(a, b))
    families = sorted({id(f): f for f in family.values()}.values(), key=len, reverse=True)
    runs = "|".join("[" + "".join(map(re.escape, sorted(f))) + "]+" for f in families)
    return f"(?s:{SPACE}*(?:{runs}|[^{SPACE}])|{SPACE}+)" if runs else f"(?s:{SPACE}*[^{SPACE}]|{SPACE}+)"


class Pieces(dict):
    """A model's encoder and decoder.  As a dict it remembers stretches of normalised text: pairs of a
    piece's number and the characters it covers, as bytes of 32-bit numbers."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec, trainer = proto.normalizer_spec, proto.trainer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix \
                or not spec.escape_whitespaces or {p.type for p in proto.pieces} & {USER_DEFINED, UNUSED}:
            raise ValueError("only BPE models with byte pieces and leading space signs are supported")
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.number = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        scores = sorted({proto.pieces[i].score for i in self.number.values()}, reverse=True)
        places = {score: place for place, score in enumerate(scores)}
        self.rank = {piece: places[proto.pieces[i].score] for piece, i in self.number.items()}  # best first
        self.byte = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        surface = {UNKNOWN: lambda _: trainer.unk_surface.encode(), CONTROL: lambda _: b"", BYTE: lambda p: bytes([int(p[3:5], 16)])}
        self.surface = [surface.get(p.type, lambda p: p.replace(SPACE, " ").encode())(p.piece) for p in proto.pieces]
        self.longest = max(map(len, self.rank), default=0)
        self.joints = {piece[i:i + 2] for piece in self.rank for i in range(len(piece) - 1)}
        self.stretches = re.compile(stretch_pattern(self.joints))

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters, and its end, the byte of the source it came from."""
        if not self.map.units and not self.trim:
            source = np.concatenate([[0], np.cumsum(utf8_lengths(text))])
            if not text or not self.prefix:
                return text.replace(" ", SPACE), source
            return SPACE + text.replace(" ", SPACE), np.concatenate([[0], source])
        data, at, characters, source, spaced = text.encode(), 0, [], [], self.trim
        while at < len(data):
            length, found = self.map.longest(data, at)
            if not length:
                length = next(i for i in range(1, 5) if at + i == len(data) or data[at + i] & 0xC0 != 0x80)
                found = data[at:at + length]
            for character in found.decode():
                if character != " " or not spaced:
                    characters.append(SPACE if character == " " else character)
                    source.append(at)
                spaced = self.trim and character == " "  # spaces at the start and after another go
            at += length
        while self.trim and characters and characters[-1] == SPACE:
            at = source.pop()
            characters.pop()
        if characters and self.prefix:
            characters.insert(0, SPACE)
            source.insert(0, source[0])
        return "".join(characters), np.array([*source, at])

    def __missing__(self, stretch: str) -> bytes:
        short = len(stretch) <= LONGEST_KEPT
        if not short:
            cuts = [i for i in range(1, len(stretch)) if stretch[i - 1:i + 1] not in self.joints]
            if cuts:
                return b"".join(self[stretch[a:b]] for a, b in zip([0, *cuts], [*cuts, len(stretch)]))
        pairs = []
        for piece in self.joined_short(stretch) if short else self.joined_long(stretch):
            if piece in self.number:
                pairs += self.number[piece], len(piece)
            else:  # the last byte covers the character
                for byte in piece.encode():
                    pairs += self.byte[byte], 0
                pairs[-1] = 1
        found = array("i", pairs).tobytes()
        if short:
            if len(self) >= MEMORY_STRETCHES:
                self.clear()
            self[stretch] = found
        return found

    def joined_short(self, text: str) -> list[str]:
        """Join neighbours, the best-ranked piece first and the leftmost of equals, until no pair is a piece."""
        rank, none = self.rank.get, len(self.rank)
        parts = list(text)
        ranks = [rank(a + b, none) for a, b in pairwise(parts)]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], none)
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], none)
        return parts

    def joined_long(self, text: str) -> Iterator[str]:
        """:meth:`joined_short` in a time that grows little faster than the text."""
        n = len(text)
        end, before = array("q", range(1, n + 1)), array("q", range(-1, n))
        waiting: list[int] = []  # rank, start and end of a possible piece in one number

        def offer(start: int) -> None:
            if start >= 0 and end[start] < n:
                stop = end[end[start]]
                if stop - start <= self.longest and (rank := self.rank.get(text[start:stop])) is not None:
                    heapq.heappush(waiting, (rank << 40 | start) << 8 | stop - start)

        for start in range(n - 1):
            offer(start)
        while waiting:
            best = heapq.heappop(waiting)
            start = best >> 8 & (1 << 40) - 1
            stop, middle = start + (best & 255), end[start]
            if middle and middle < n and end[middle] == stop:
                end[start], end[middle] = stop, 0
                if stop < n:
                    before[stop] = start
                offer(before[start])
                offer(start)
        start = 0
        while start < n:
            yield text[start:end[start]]
            start = end[start]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece numbers, and the first byte and the end of the source text that each piece stands for."""
        normal, source = self.normalised(text)
        pairs = np.frombuffer(b"".join(map(self.__getitem__, self.stretches.findall(normal))), "<i4").reshape(-1, 2)
        covered = pairs[:, 1].astype(np.int64)
        ends = np.cumsum(covered)
        return pairs[:, 0], source[ends - covered], source[ends]

    def decode(self, numbers: np.ndarray) -> str:
        """The text of pieces that were made from a text."""
        texts = list(map(self.surface.__getitem__, numbers.tolist()))
        for i, text in enumerate(texts if self.prefix or self.trim else []):
            texts[i] = text.removeprefix(b" ")
            if text != b" " or not self.trim:  # trimmed texts start with the first piece that is more than a space
                break
        return b"".join(texts).decode(errors="replace")


@functools.cache
def encoder(model: bytes) -> Pieces:
    return Pieces(model)


ENCODED = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "starts": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()),
                     "decoded": pa.string()})


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, starts, ends, decoded) per row of ``docs(doc_id, text)``: the pieces, the bytes of the
    text from which each was made, and the text that they give."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)

        def rows(doc_ids: list, found: list[tuple]) -> pa.RecordBatch:
            offsets = np.cumsum([0, *(len(f[0]) for f in found)]).astype("i4")
            lists = [pa.ListArray.from_arrays(offsets, np.concatenate([f[i] for f in found])) for i in range(3)]
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *lists, pa.array([f[3] for f in found])], schema=ENCODED)

        for batch in batches:
            ids, found, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py() or ""
                numbers, starts, ends = pieces.encode(text)
                ids.append(doc_id.as_py())
                found.append((numbers, starts, ends, pieces.decode(numbers)))
                size += len(text)
                if size > BATCH_CHARS:
                    yield rows(ids, found)
                    ids, found, size = [], [], 0
            if ids:
                yield rows(ids, found)

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "doc_id bigint, ids array<int>, starts array<bigint>, ends array<bigint>, decoded string")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Each document's number of pieces, and digests of their numbers and of the decoded text."""
    return encoded(docs, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return encoding_digests(corpus_table(spark, folder, "documents"), file.read())
