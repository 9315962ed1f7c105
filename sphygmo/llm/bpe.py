"""Byte-level BPE encoding and decoding by tree reduction.

The encodings of two neighbouring byte strings can be joined without encoding
the whole again. A token sequence is the BPE encoding of its bytes exactly if
every pair of neighbouring tokens is (the first merge that crossed a token
border would also happen in that pair alone). So only a window around the seam
is encoded anew; it grows until its outer tokens form such pairs with the
tokens beside them, which proves that everything outside stays as it is.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: The pattern that the rank files were made for; matches are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters and numbers of Unicode versions after 16, hexadecimal. The patterns of rank files don't know them as such.
LATER_LETTERS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 "
    "16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 "
    "1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F "
)
#: Encodings of each kind that a Python worker remembers before it starts afresh.
REMEMBERED = 250_000
#: Encoded words that it remembers; frequent ones outlive a fresh start.
WORDS = 200_000
#: Documents returned at once; ids and decoded bytes take more room than their texts.
ROWS_OUT = 500


_LATER = regex.compile("[" + regex.sub(r"[0-9A-F]+", lambda m: f"\\U{int(m[0], 16):08x}", LATER_LETTERS).replace(" ", "") + "]")


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        rows = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern)
        self._packed: dict[str, bytes] = {}
        self._halves: dict[bytes, tuple[int, ...]] = {}
        self._earlier: dict[str, bytes] = {}
        self._windows: dict[tuple[int, ...], tuple[int, ...]] = {}

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Encode a short window by the definition: merge the lowest rank first, leftmost on ties."""
        ranks, size = self.ranks, len(data)
        end = list(range(1, size + 1))  # end[i]: where the part starting at i ends
        start = list(range(-1, size))  # start[i]: where the part before i starts
        queue = [(r, i, i + 2) for i in range(size - 1) if (r := ranks.get(data[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, stop = heapq.heappop(queue)
            middle = end[i]
            if middle < 0 or middle >= size or end[middle] != stop:
                continue  # one of the two parts has been merged since
            end[i], end[middle] = stop, -1
            if stop < size:
                start[stop] = i
                if (r := ranks.get(data[i : end[stop]])) is not None:
                    heapq.heappush(queue, (r, i, end[stop]))
            if i > 0 and (r := ranks.get(data[start[i] : stop])) is not None:
                heapq.heappush(queue, (r, start[i], stop))
        found, i = [], 0
        while i < size:
            found.append(ranks[data[i : end[i]]])
            i = end[i]
        return tuple(found)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring strings from their own encodings."""
        i = j = 1
        window = self._pair(left[-1], right[0])
        if window == (left[-1], right[0]):
            return left + right
        while True:
            left_stays = i >= len(left) or window[0] == left[-i] or self._stable(left[-i - 1], window[0])
            right_stays = j >= len(right) or window[-1] == right[j - 1] or self._stable(window[-1], right[j])
            if left_stays and right_stays:
                return left[:-i] + window + right[j:]
            i, j = i if left_stays else min(2 * i, len(left)), j if right_stays else min(2 * j, len(right))
            window = self._window(left[-i:] + right[:j])

    def _window(self, tokens: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of some tokens' bytes."""
        found = self._windows.get(tokens)
        if found is None:
            found = self.merge(b"".join(map(self.tokens.__getitem__, tokens)))
            if len(tokens) <= 4:
                if len(self._windows) >= REMEMBERED:
                    self._windows.clear()
                self._windows[tokens] = found
        return found

    def _pair(self, a: int, b: int) -> tuple[int, ...]:
        return self._window((a, b))

    def _stable(self, a: int, b: int) -> bool:
        return self._pair(a, b) == (a, b)

    def reduce(self, data: bytes) -> tuple[int, ...]:
        """Encode both halves, then join them. Halves start at multiples of powers of two, so that many recur."""
        known = self._halves.get(data)
        if known is None:
            if len(data) == 1:
                return (self.ranks[data],)
            middle = 1 << (len(data) - 1).bit_length() - 1
            known = self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))
            if len(data) <= 8:
                if len(self._halves) >= REMEMBERED:
                    self._halves.clear()
                self._halves[data] = known
        return known

    def split(self, text: str) -> list[str]:
        """The pieces that are encoded separately."""
        known = _LATER.sub("\ue000", text)  # a character that is neither letter nor number
        if known == text:
            return self.pieces.findall(text)
        return [text[m.start() : m.end()] for m in self.pieces.finditer(known)]

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        if len(self._packed) >= WORDS:
            self._earlier, self._packed = self._packed, {}
        packed, earlier = self._packed, self._earlier
        parts = []
        for piece in self.split(text):
            ids = packed.get(piece)
            if ids is None:
                ids = earlier.get(piece)
                if ids is None:
                    data = piece.encode()
                    rank = self.ranks.get(data)
                    found = (rank,) if rank is not None else self.reduce(data)
                    ids = pack(f"<{len(found)}I", *found)
                if len(piece) <= 64:
                    packed[piece] = ids
            parts.append(ids)
        return b"".join(parts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes of the ids: long sequences are halved and their parts concatenated."""
        if len(ids) > 1 << 18:
            middle = len(ids) // 8 * 4
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def _tokenizer(rank_lines: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_lines, pattern)


def _in_python(rows: DataFrame, column: str, rank_file: str, pattern: str, added: dict[str, Callable[[ByteBpe, list], list]]) -> DataFrame:
    """Add binary columns, each computed from the one before it, in one Python step.

    The step hands Arrow columns on untouched, so null and large ids stay exact.
    The rank file is fixed in size and travels with the task.
    """
    with open(rank_file, "rb") as f:
        rank_lines = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(rank_lines, pattern)
        for batch in batches:
            for at in range(0, len(batch), ROWS_OUT):
                some = batch.slice(at, ROWS_OUT)
                values, columns = some[column].to_pylist(), [c for name, c in zip(some.schema.names, some.columns) if name != "text"]
                for change in added.values():
                    values = change(bpe, values)
                    columns.append(pa.array(values, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = StructType([field for field in rows.schema if field.name != "text"])
    for name in added:
        schema = schema.add(name, "binary")
    return rows.mapInArrow(run, schema)


def _encoded(bpe: ByteBpe, texts: list[str | None]) -> list[bytes]:
    return [bpe.encode(text) if text else b"" for text in texts]


def _decoded(bpe: ByteBpe, ids: list[bytes | None]) -> list[bytes]:
    return [bpe.decode(each) if each else b"" for each in ids]


def encode_documents(documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text: ``doc_id``, ``ids`` (binary, little-endian 32-bit each).

    A null or empty text gives empty ids; null ids of documents stay null and
    repeated rows are encoded each. Other columns of ``documents`` are not read.
    """
    return _in_python(documents.select("doc_id", "text"), "text", rank_file, pattern, {"ids": _encoded})


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Turn ``ids`` back: ``doc_id``, ``ids``, ``decoded`` (binary; null or empty ids give no bytes)."""
    return _in_python(encoded.select("doc_id", "ids"), "ids", rank_file, SPLIT_PATTERN, {"decoded": _decoded})


def round_trip(documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode and decode every text in one step: ``doc_id``, ``ids``, ``decoded``.

    A task then holds the tables of one tokenizer, not of two.
    """
    return _in_python(documents.select("doc_id", "text"), "text", rank_file, pattern, {"ids": _encoded, "decoded": _decoded})
