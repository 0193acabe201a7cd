"""Byte-level BPE encoding and decoding.

A text is split by the vocabulary's pattern and each match is encoded on its
own: the pair of neighbouring tokens with the lowest rank is merged, leftmost
first, until no pair has a rank. Short matches look through all their pairs for
the lowest rank. For long ones a segment tree over the byte positions holds the
lowest rank and its leftmost place at its root, and a merge updates only the
paths above the two live neighbours and the position that goes. Many matches lie
side by side in one array, so one NumPy call advances all.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopflow.llm.expressions import plain, read_documents

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = np.int64(1) << 62  # stands for "this pair has no rank"
PLACE_BITS = 32
CELLS = 1 << 16  # tree leaves handled at once
SHORT = 32  # bytes up to which looking through all pairs is faster than keeping a tree
REMEMBERED = 300_000  # encoded matches that a task keeps for later texts
SLICE = 1 << 21  # characters that a task encodes together
DECODED_ROWS = 500  # texts that a task decodes together


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 and number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class ByteBpe:
    """Encoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.find = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[token[:i]] << PLACE_BITS) | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        left, right = np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)
        self.byte_pairs = self._rank(left, right, np.int64(0))
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Tree values: rank of each pair above its place; NEVER where a side is missing (-1) or no token joins them."""
        key = (left << PLACE_BITS) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, (self.pair_ranks[at] << PLACE_BITS) | place, NEVER)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Encode byte strings of at most ``width`` (a power of two) bytes."""
        n = len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, n)
        live = np.arange(width) < size[:, None]
        ids = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        data = np.zeros((n, width), np.int64)
        data[live] = np.frombuffer(b"".join(pieces), np.uint8)
        ids[:, :width][live] = self.byte_ids[data[live]]
        place = np.arange(width, dtype=np.int64)
        after = np.tile(place + 1, (n, 1))
        after[np.arange(n), size - 1] = width
        before = np.tile(place - 1, (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), NEVER)
        tree[:, width:-1] = np.where(live[:, 1:], self.byte_pairs[(data[:, :-1] << 8) | data[:, 1:]] | place[:-1], NEVER)
        short = width <= SHORT
        for k in range(-1 if short else width.bit_length() - 2, -1, -1):
            low = 1 << k
            tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])
        rows = np.arange(n)
        while len(rows):
            best = tree[rows, width:].min(1) if short else tree[rows, 1]
            rows, best = rows[best < NEVER], best[best < NEVER]
            at = best & ((1 << PLACE_BITS) - 1)
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            ids[rows, at] = best >> PLACE_BITS
            ids[rows, gone] = -1
            after[rows, at] = right
            has_right, has_left = right < width, left < width
            before[rows[has_right], right[has_right]] = at[has_right]
            tree[rows, width + gone] = NEVER
            tree[rows, width + at] = self._rank(ids[rows, at], ids[rows, right], at)
            tree[rows[has_left], width + left[has_left]] = self._rank(
                ids[rows[has_left], left[has_left]], ids[rows[has_left], at[has_left]], left[has_left])
            for changed in () if short else (gone, at, np.where(has_left, left, at)):
                node = (width + changed) >> 1
                while len(node) and node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node >>= 1
        kept = ids[:, :width] >= 0
        out = ids[:, :width][kept].astype("<i4").tobytes()
        ends = 4 * np.cumsum(kept.sum(1))
        return [out[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Little-endian 32-bit ids of each distinct match."""
        done, by_width = {}, {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                done[piece] = self.ranks[raw].to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, members in by_width.items():
            step = max(CELLS // width, 1)
            for i in range(0, len(members), step):
                part = members[i:i + step]
                done.update(zip([p for p, _ in part], self._merge([raw for _, raw in part], width)))
        return done

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        matches = [self.find(text) for text in texts]
        new = self.encode_pieces(set().union(*matches).difference(self.known))
        self.known.update(new)
        coded = [b"".join(map(self.known.__getitem__, found)) for found in matches]
        # Frequent matches come early, so those that find no more room are rare.
        for _ in range(len(self.known) - REMEMBERED):
            self.known.popitem()  # the newest
        return coded


@lru_cache(maxsize=2)
def _codec(lines: bytes) -> ByteBpe:
    """One codec for each vocabulary and Python worker."""
    return ByteBpe(parse_ranks(lines))


@lru_cache(maxsize=2)
def _token_bytes(lines: bytes) -> pa.Array:
    """The bytes of each token, at the place of its rank; null where no token has that rank."""
    tokens = {rank: token for token, rank in parse_ranks(lines).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def decode(lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """The joined bytes of each list of ids; a null list stays null."""
    ids = lists.flatten()
    found = token_bytes.take(ids)
    if found.null_count:
        raise ValueError("an id stands for no token")
    # The tokens' bytes lie one after the other, so a text ends where its last token does.
    _, offsets, data = found.buffers()
    last = np.cumsum([0, *lists.value_lengths().fill_null(0).to_numpy()])
    ends = np.frombuffer(offsets, np.int32)[found.offset:][last] if len(ids) else np.zeros(len(last), np.int32)
    whole = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), data])
    return pc.if_else(lists.is_valid(), whole, None)


def _text_slices(texts: pa.Array, size: int = SLICE) -> Iterable[list[str]]:
    """The batch's texts in runs of about ``size`` characters, so that a batch of long texts needs little memory."""
    part, held = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        held += len(part[-1])
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def encoder(spark: SparkSession, rank_file: str):
    """A column function from text to array<int>. A null text is empty and has no tokens."""
    lines = spark.sparkContext.broadcast(_read(rank_file))

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(lines.value)
        for texts in batches:
            for part in _text_slices(texts):
                ids = codec.encode(part)
                ends = np.cumsum([0, *(len(p) // 4 for p in ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    # Spark repeats a deterministic function inside each Python function of its result: decoding would encode again.
    return encode.asNondeterministic()


def decoder(spark: SparkSession, rank_file: str):
    """A column function from array<int> to the bytes that the tokens stand for; null stays null."""
    lines = spark.sparkContext.broadcast(_read(rank_file))

    @arrow_udf("binary")
    def decode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = _token_bytes(lines.value)
        for tokens in batches:
            for i in range(0, len(tokens), DECODED_ROWS):
                yield decode(tokens.slice(i, DECODED_ROWS), token_bytes)

    return decode_tokens


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``tokens`` of every document."""
    encode = encoder(docs.sparkSession, rank_file)
    return plain(docs, id=id_col, text=text_col).select(F.col("id").alias(id_col), encode("text").alias("tokens"))


def document_tokens(spark: SparkSession, root: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    ranks = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(read_documents(spark, root), ranks)
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoder(spark, ranks)("tokens"), 256).alias("decoded_sha256"),
    )
