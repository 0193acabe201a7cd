"""Packing of documents into training sequences by minimum bin slack.

Documents longer than a sequence are cut into full sequences and a rest. Bins
are then filled by how many pieces of each length remain, not piece by piece:
a subset-sum over a bit set finds the lengths that fill what the longest
remaining piece leaves open, as near to capacity as can be, and that filling
is repeated while its lengths last. The plan therefore takes a number of steps
that depends on the sequence length and not on the number of documents.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.expressions import plain, read_documents
from shopflow.llm.repeats import store

SEQUENCE = 4096
END_OF_TEXT = 2
GROUP_PIECES = 40_000  # pieces packed together in one task, which holds their lengths
CASE_MATTERS = b"<|", b"\xcc", b"\xcd"  # special tokens; first bytes of the combining marks U+0300 to U+036F
CLOSING_MARKS = b".,;:!?#$*%&|<>)\"'"
LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")  # of ASCII and Latin-1
REMEMBERED = 400_000  # tokenized words that a task keeps for later texts


def best_filling(lengths: list[int], left: Counter, room: int) -> Counter:
    """How many pieces of each length to take so that their sum is as near to ``room`` as possible, and not above.

    ``lengths`` come longest first.
    Bit ``s`` of ``sums`` tells whether some choice of the lengths seen so far adds up to ``s``.
    """
    sums, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in lengths[bisect_left(lengths, -room, key=neg):]:
        many = min(left[length], room // length)
        take = 1
        while many and sums.bit_length() <= room:
            take = min(take, many)
            steps.append((length, take, sums))
            sums |= (sums << (take * length)) & mask
            many, take = many - take, take * 2
        if sums.bit_length() > room:
            break
    chosen, total = Counter(), sums.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= take * length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int = SEQUENCE) -> Iterator[tuple[int, Counter]]:
    """Fillings and how many bins get each, until no piece is left."""
    left = Counter({length: n for length, n in counts.items() if n})
    lengths = sorted(left, reverse=True)
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        filling = best_filling(lengths, left, capacity - longest)
        left[longest] += 1
        filling[longest] += 1
        bins = min(left[length] // n for length, n in filling.items())
        for length, n in filling.items():
            left[length] -= bins * n
            if not left[length]:
                del lengths[bisect_left(lengths, -length, key=neg)]
        yield bins, filling


def place_pieces(lengths: np.ndarray, capacity: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset within the bin of each piece."""
    order = np.argsort(-lengths, kind="stable")
    distinct, first, counts = np.unique(-lengths[order], return_index=True, return_counts=True)
    next_of = dict(zip((-distinct).tolist(), first.tolist()))
    bin_of, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for bins, filling in plan_bins(dict(zip((-distinct).tolist(), counts.tolist())), capacity):
        at = 0
        for length, n in filling.items():
            for _ in range(n):
                members = order[next_of[length]:next_of[length] + bins]
                bin_of[members], offset[members] = np.arange(made, made + bins), at
                next_of[length] += bins
                at += length
        made += bins
    return bin_of, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length`` of 1 to ``capacity``.

    ``piece`` numbers the pieces and is dropped. They are dealt at random into groups, and each
    group is packed by itself; at most a few bins of a group stay partly filled. Only lengths
    are grouped: the pieces' other columns, such as their ids, meet their places in a join.
    """
    groups = max(-(-pieces.count() // GROUP_PIECES), 1)

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("piece")  # a task that runs again places its pieces alike
        bins, offset = place_pieces(rows["length"].to_numpy(), capacity)
        return pa.table({"piece": rows["piece"], "sequence_id": (key[0].as_py() << 32) + bins, "offset": offset})

    group = F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("packing_group")
    lengths = pieces.select("piece", "length", group).groupBy("packing_group")
    places = lengths.applyInArrow(pack, "piece long, sequence_id long, offset long")
    return pieces.join(places.hint("shuffle_hash"), "piece").drop("piece")


def _words(text: str) -> list[bytes]:
    """The text's words in UTF-8.

    The tokenizer ignores case, so lowering ASCII letters leaves fewer distinct words. It composes
    letters with combining marks before it lowers them, and tells special tokens by their case,
    so words that may hold either stay as they are.
    """
    data = text.encode().replace(b"\n", b" ")
    if not any(sign in data for sign in CASE_MATTERS):
        return data.lower().split(b" ")
    return [word.lower() if word.isascii() and b"<|" not in word else word for word in data.split(b" ")]


def _stem(word: bytes) -> tuple[bytes, bytes]:
    """A word and the punctuation after its last letter, which the tokenizer never joins."""
    stem = word.rstrip(CLOSING_MARKS)
    return (stem, word[len(stem):]) if stem[-1:].isalpha() and b"<|" not in word else (word, b"")


class WordTokenizer:
    """Ids of texts by a tokenizer that never joins characters across white space."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE
        from tokenizers.normalizers import Lowercase
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        model, suffix = parts["model"], parts["model"].get("end_of_word_suffix")
        self.of_letters = None
        if suffix and '"ByteLevel"' in json.dumps(parts["pre_tokenizer"]):
            # Letters alone are never split before they are encoded, and of the rewriting only lower case concerns them.
            # They come once each, so the model needs no memory of its own.
            options = {name: value for name, value in model.items() if name not in ("type", "vocab", "merges") and value is not None}
            merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
            self.of_letters = Tokenizer.from_str(definition)
            self.of_letters.model = BPE(model["vocab"], merges, cache_capacity=0, **options)
            self.of_letters.normalizer = Lowercase()
            self.of_letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            self.ends_word = np.zeros(max(model["vocab"].values()) + 1, bool)
            self.ends_word[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [_words(text) for text in texts]
        new = set().union(*split).difference(self.known)
        letters = set(filter(LETTERS.fullmatch, new))
        parts = {word: _stem(word) for word in new - letters}
        stems = set().union(*parts.values()).difference(self.known, letters)
        plain_stems = set(filter(LETTERS.fullmatch, stems))
        added = self._encode_letters(list(letters | plain_stems)) | self._encode_words(list(stems - plain_stems))
        self.known.update(added)
        self.known.update({word: self.known[stem] + self.known[marks] for word, (stem, marks) in parts.items()})
        coded = [b"".join(map(self.known.__getitem__, found)) for found in split]
        # Frequent words come early, so those that find no more room are rare.
        for _ in range(len(self.known) - REMEMBERED):
            self.known.popitem()  # the newest
        return coded

    def _encode_letters(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words that consist of ``LETTERS``: many are read as one line and told apart by the tokens that end a word."""
        if self.of_letters is None:
            return self._encode_words(words)
        found = {}
        for i in range(0, len(words), 20_000):
            part = words[i:i + 20_000]
            lines = [b" ".join(part[j:j + 50]).decode() for j in range(0, len(part), 50)]
            coded = self.of_letters.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable(line.ids for line in coded), "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            found.update(zip(part, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)), strict=True))
        return found

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        found = {}
        for i in range(0, len(words), 20_000):
            part = words[i:i + 20_000]
            coded = self.tokenizer.encode([word.decode() for word in part], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, "<u4").tobytes()
            ends = (4 * np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(part)), "right")).tolist()
            found.update(zip(part, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        return found


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each definition and Python worker."""
    return WordTokenizer(definition)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE, end_id: int = END_OF_TEXT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every document: full sequences and a rest.

    Columns: doc_id, start, length, doc_tokens and ``ids`` (32-bit little-endian). Each
    document ends in ``end_id``; a null or empty text has that token alone.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = plain(docs, doc_id=id_col, text=text_col)
    schema = rows.select("doc_id").schema
    for name in ("start", "length", "doc_tokens"):
        schema = schema.add(name, "long")
    schema = schema.add("ids", "binary")
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for whole in batches:
            for i in range(0, len(whole), 2000):
                batch = whole.slice(i, 2000)
                source, start, length, total, ids = [], [], [], [], []
                for row, coded in enumerate(tokenizer.encode([t or "" for t in batch["text"].to_pylist()])):
                    coded += end
                    for at in range(0, len(coded), 4 * capacity):
                        piece = coded[at:at + 4 * capacity]
                        source.append(row)
                        start.append(at // 4)
                        length.append(len(piece) // 4)
                        total.append(len(coded) // 4)
                        ids.append(piece)
                columns = [batch["doc_id"].take(pa.array(source, pa.int64())), *(pa.array(c, pa.int64()) for c in (start, length, total))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=schema.names)

    return rows.mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE) -> DataFrame:
    """Tokenize documents and place every piece, with its ``ids``, in a sequence."""
    pieces = cut_documents(docs, tokenizer_file, capacity).withColumn("piece", F.monotonically_increasing_id())
    return pack_pieces(store(pieces, "token-pieces"), capacity).withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(spark: SparkSession, root: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Where the tokens of all documents lie in sequences of at most 4096, with a checksum of the packed ids."""
    packed = pack_documents(read_documents(spark, root), os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
