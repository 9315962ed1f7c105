"""Language-model scores from Elias-Fano n-gram tries that are spread over the cluster.

Documents are dealt into blocks. A block lists its distinct words and, under
each, the words that follow it, with their training counts, and sends the lists
to the shards that own the words. A shard sums the counts of all blocks into a
trie: words in order, monotone Elias-Fano pointers to their successors, and
quantised smoothed probabilities. It looks up the lists of every block, finding
successors relative to their word, and sends the answers back. Blocks then
score their documents. No model has to fit in one place.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text in a block, on average.
BLOCK_CHARS = 12_000_000
#: Characters of text for each shard of the trie.
SHARD_CHARS = 25_000_000
#: The token after the last word of every document.
END = b"\n"
#: Share of each count that smoothing moves to unseen successors.
DISCOUNT = 0.75
#: Steps of quantised log10 probabilities for one power of ten. One byte spans 0 to -12.7, which is
#: enough for successors seen once after a word that occurs a trillion times.
STEPS = 20
#: Successors are told apart by this many bits of their hash, within their word.
TAIL = 40


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def quantise(probability: np.ndarray) -> np.ndarray:
    """One byte for each probability; 0 stands for none."""
    with np.errstate(divide="ignore"):
        steps = np.rint(-np.log10(probability) * STEPS)
    return np.where(probability > 0, np.clip(255 - steps, 1, 255), 0).astype(np.uint8)


def restore(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((codes.astype(np.float64) - 255) / STEPS), 0.0)


class EliasFano:
    """A monotone sequence: low bits as they are, high bits in unary, both memory-mapped."""

    def __init__(self, values: np.ndarray, folder: str, name: str):
        top = int(values[-1])
        self.low_bits = np.uint64(max(0, (top // len(values)).bit_length() - 1))
        self.mask = (np.uint64(1) << self.low_bits) - np.uint64(1)
        high = (values >> self.low_bits).astype(np.int64)
        unary = np.zeros(len(values) + int(high[-1]) + 1, bool)
        unary[high + np.arange(len(values))] = True
        self.low = self._mapped((values & self.mask).astype(np.min_scalar_type(self.mask)), f"{folder}/{name}.low")
        self.high = self._mapped(np.packbits(unary), f"{folder}/{name}.high")
        gaps = np.flatnonzero(np.unpackbits(self.high, count=len(unary)) == 0)
        #: How many values have smaller high bits, for each value of the high bits.
        self.starts = np.concatenate([[0], gaps - np.arange(len(gaps))])

    @staticmethod
    def _mapped(data: np.ndarray, path: str) -> np.ndarray:
        data.tofile(path)
        return np.memmap(path, data.dtype, "r")

    def get(self, places: np.ndarray) -> np.ndarray:
        high = np.searchsorted(self.starts, places, "right") - 1
        return (high.astype(np.uint64) << self.low_bits) | self.low[places].astype(np.uint64)

    def search(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of values, and whether they are there: a binary search among those with the same high bits."""
        high = np.minimum(sought >> self.low_bits, np.uint64(len(self.starts) - 1)).astype(np.int64)
        begin, end = self.starts[high], self.starts[np.minimum(high + 1, len(self.starts) - 1)]
        low, stop = (sought & self.mask).astype(self.low.dtype), end.copy()
        while (open_ := begin < stop).any():
            middle = np.minimum((begin + stop) // 2, len(self.low) - 1)
            less = self.low[middle] < low
            begin, stop = np.where(open_ & less, middle + 1, begin), np.where(open_ & ~less, middle, stop)
        place = np.minimum(begin, len(self.low) - 1)
        return place, (begin < end) & (self.low[place] == low)


class Trie:
    """Words with counts, and under each its successors with discounted probabilities."""

    def __init__(self, words: np.ndarray, owners: np.ndarray, tails: np.ndarray, counts: np.ndarray, folder: str):
        """``words`` in order, each with successors: ``owners`` (places of words), ``tails`` in order, ``counts``."""
        starts = np.searchsorted(owners, np.arange(len(words) + 1)).astype(np.uint64)
        self.words = EliasFano(words, folder, "words")
        self.pointers = EliasFano(starts, folder, "pointers")
        self.tails = EliasFano((owners.astype(np.uint64) << np.uint64(TAIL)) | tails, folder, "tails")
        self.counts = np.bincount(owners, counts, len(words)).astype(np.uint64)
        self.codes = quantise((counts - DISCOUNT) / self.counts[owners])

    def find(self, words: np.ndarray, owners: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of words, codes of the mass they leave to any word, and codes of successors."""
        at, known = self.words.search(words)
        spread = (self.pointers.get(at + 1) - self.pointers.get(at)).astype(np.int64)
        rest = np.where(known, DISCOUNT * spread / self.counts[at], 1.0)
        relative = (at[owners].astype(np.uint64) << np.uint64(TAIL)) | tails
        place, seen = self.tails.search(relative)
        codes = np.where(seen & known[owners], self.codes[place], 0).astype(np.uint8)
        return np.where(known, self.counts[at], 0).astype(np.uint64), quantise(rest), codes


def shard_starts(shards: int) -> np.ndarray:
    """The first hash of each shard; shards own equal ranges."""
    return np.array([(s << 64) // shards for s in range(shards)], np.uint64)


class Block:
    """The tokens of a block's documents, as places in its lists of words and of successors."""

    def __init__(self, texts: list[str | None], learns: np.ndarray):
        words = [(text or "").encode().lower().split() for text in texts]  # bytes: A-Z and ASCII white space only
        self.lengths = np.array([len(w) + 1 for w in words], np.int64)
        codes, distinct = pd.factorize(np.array([t for w in words for t in (*w, END)], dtype=object))
        hashed = hashes(list(distinct))
        order = np.argsort(hashed)
        self.words = hashed[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.tokens = place[codes]
        self.document = np.repeat(np.arange(len(words)), self.lengths)
        # The word before a document's first is the end of another.
        end = place[np.flatnonzero(distinct == END)]
        before = np.concatenate([end, self.tokens[:-1]]) if len(self.tokens) else self.tokens
        pairs = (before.astype(np.uint64) << np.uint64(32)) | self.tokens.astype(np.uint64)
        pairs, self.pair_of = np.unique(pairs, return_inverse=True)
        self.owners = (pairs >> np.uint64(32)).astype(np.int64)
        self.followers = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.tails = self.words[self.followers] & np.uint64((1 << TAIL) - 1)
        self.counts = np.bincount(self.pair_of, learns[self.document], len(pairs)).astype(np.uint32)

    def shard_bounds(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each shard's words and successors start."""
        words = np.append(np.searchsorted(self.words, shard_starts(shards)), len(self.words))
        return words, np.searchsorted(self.owners, words)

    def requests(self, shards: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
        words, pairs = self.shard_bounds(shards)
        for shard in range(shards):
            a, b, c, d = words[shard], words[shard + 1], pairs[shard], pairs[shard + 1]
            if a < b:
                fan = np.bincount(self.owners[c:d] - a, minlength=b - a).astype(np.uint32)
                tails = self.tails[c:d].view(np.uint8).reshape(-1, 8)[:, : TAIL // 8]
                yield shard, self.words[a:b].tobytes(), fan.tobytes(), tails.tobytes(), self.counts[c:d].tobytes()


def _request(row: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words, fan, counts = np.frombuffer(row.words, np.uint64), np.frombuffer(row.fan, np.uint32), np.frombuffer(row.counts, np.uint32)
    tails = np.zeros((len(counts), 8), np.uint8)
    tails[:, : TAIL // 8] = np.frombuffer(row.tails, np.uint8).reshape(-1, TAIL // 8)
    return words, np.repeat(np.arange(len(words)), fan), tails.view(np.uint64).ravel(), counts


def answer(requests: pd.DataFrame) -> pd.DataFrame:
    """Build one shard's trie from the counts of all blocks and look up each block's lists."""
    lists = [_request(row) for row in requests.itertuples()]
    words = np.unique(np.concatenate([own[np.unique(owners[count > 0])] for own, owners, _, count in lists]))
    keys = [(np.searchsorted(words, own)[owners].astype(np.uint64) << np.uint64(TAIL) | tails)[count > 0] for own, owners, tails, count in lists]
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(place, np.concatenate([count[count > 0] for *_, count in lists]), len(key))
    del keys, place
    found = []
    with tempfile.TemporaryDirectory() as folder:
        if len(words):
            trie = Trie(words, (key >> np.uint64(TAIL)).astype(np.int64), key & np.uint64((1 << TAIL) - 1), counts, folder)
        for own, owners, tails, _ in lists:
            if len(words):
                found.append([x.tobytes() for x in trie.find(own, owners, tails)])
            else:  # only held-out documents have words here
                found.append([bytes(8 * len(own)), b"\xff" * len(own), bytes(len(tails))])
    return requests[["block", "shard"]].assign(**dict(zip(("found", "rest", "codes"), zip(*found, strict=True), strict=True)))


def vocabulary(rows: DataFrame, shards: int) -> tuple[int, int]:
    """How many tokens the training documents have, and how many distinct ones."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [(text or "").encode().lower().split() for text in batch["text"]]
            distinct = np.sort(hashes(list({END}.union(*words)))) if words else np.array([], np.uint64)
            starts = np.searchsorted(distinct, shard_starts(shards))
            parts = [part.tobytes() for part in np.split(distinct, starts[1:])]
            tokens = [sum(map(len, words)) + len(words)] + [0] * (shards - 1)
            yield pd.DataFrame({"shard": range(shards), "tokens": tokens, "words": parts})

    def counted(part: pd.DataFrame) -> pd.DataFrame:
        distinct = len(np.unique(np.frombuffer(b"".join(part["words"]), np.uint64)))
        return pd.DataFrame({"tokens": [part["tokens"].sum()], "distinct": [distinct]})

    lists = rows.where("learns").select("text").mapInPandas(listed, "shard int, tokens long, words binary")
    sums = lists.groupBy("shard").applyInPandas(counted, "tokens long, distinct long").agg(F.sum("tokens"), F.sum("distinct")).first()
    return sums[0] or 0, sums[1] or 0


def score_documents(documents: DataFrame, learns: str = "true") -> DataFrame:
    """Log10 probability of every whole text under a model of the documents for which ``learns`` holds.

    Words are separated by ASCII white space, with A-Z lower-cased; every
    document ends with one more token. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (single tokens, each count raised by 0.1) and ``score`` (each token after
    the one before it, interpolated with single tokens). Null and empty texts
    are one end token; repeated rows and rows without an id count and are scored each; without
    training documents all tokens are unknown. ``learns`` is an SQL condition.
    """
    # Ids travel as text, as pandas would round large ones in a column with nulls.
    rows = documents.select(F.col("doc_id").cast("string"), "text", F.coalesce(F.expr(learns), F.lit(False)).alias("learns"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, shards = chars // BLOCK_CHARS + 1, chars // SHARD_CHARS + 1
    tokens, distinct = vocabulary(rows, shards)
    total = tokens + 0.1 * (distinct + 1)
    block = F.pmod(F.xxhash64("doc_id", "text", F.lit("block")), F.lit(blocks)).cast("int")
    dealt = rows.withColumn("block", block).repartition(blocks, "block")

    def ask(part: pd.DataFrame) -> pd.DataFrame:
        own = Block(part["text"].tolist(), part["learns"].to_numpy(bool))
        found = [(part["block"].iloc[0], *request) for request in own.requests(shards)]
        return pd.DataFrame(found, columns=["block", "shard", "words", "fan", "tails", "counts"])

    def score(part: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        own, replies = Block(part["text"].tolist(), part["learns"].to_numpy(bool)), replies.sort_values("shard")
        count = np.frombuffer(b"".join(replies["found"]), np.uint64)
        rest = restore(np.frombuffer(b"".join(replies["rest"]), np.uint8))
        direct = restore(np.frombuffer(b"".join(replies["codes"]), np.uint8))
        single = (count + 0.1) / total
        after = np.log10(direct + rest[own.owners] * single[own.followers])
        return pd.DataFrame(
            {
                "doc_id": part["doc_id"],
                "n_tokens": own.lengths,
                "n_known": np.bincount(own.document, (count > 0)[own.tokens], len(part)).astype(np.int64),
                "train_tokens": tokens,
                "base_score": np.bincount(own.document, np.log10(single)[own.tokens], len(part)),
                "score": np.bincount(own.document, after[own.pair_of], len(part)),
            }
        )

    asked = dealt.groupBy("block").applyInPandas(ask, "block int, shard int, words binary, fan binary, tails binary, counts binary")
    answers = asked.groupBy("shard").applyInPandas(answer, "block int, shard int, found binary, rest binary, codes binary")
    columns = "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, columns)
    return scored.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
