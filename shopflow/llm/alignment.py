"""Alignment of two tokenizers' tokens over the same texts, and which tokens go together.

A running total of token lengths gives the byte at which every token ends. Both
tokenizers cover the same bytes of each document, so the total over a whole
chunk of documents names the document and the place in it by one number, and
joining the two lists of ends on it aligns all documents of the chunk at once.
Between two neighbouring ends lies exactly one overlap of a token of either
side: a link. Ends that both sides have cut the tokens into groups.

How often two tokens are linked is counted per chunk and merged by Spark. The
totals return to the chunks that hold the pair, and no text is tokenized twice.

Null and empty texts have no tokens. Nor has a text that a tokenizer does not
keep byte by byte, for example one with the character that stands for a blank
in its pieces. Rows with equal ids or texts are counted as separate documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from shopflow.llm.bpe import SPLIT_PATTERN
from shopflow.llm.expressions import plain, read_documents
from shopflow.llm.repeats import store, text_parts

CHUNK_BYTES = 1 << 21  # text whose tokens are aligned together; a longer text is a chunk by itself
CHUNK_ROWS = 5000
BLANK = "▁"  # stands for a blank in word pieces
NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level tokenizer (definition in JSON) and a word-piece tokenizer (model file), with their tokens' bytes."""

    def __init__(self, definition: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        described = json.loads(definition)
        special = {token["content"] for token in described["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=None, model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)], pa.large_binary())
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_a[list(ranks.values())] = list(map(len, ranks))
        self.length_b = pc.binary_length(self.bytes_b).to_numpy()
        # Every id in decimals, followed by each of the marks that can follow it.
        sizes = {",": len(self.length_a), "|": len(self.length_a), " ,": len(pieces), ";": len(pieces)}
        self.first_name = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
        self.names = pa.array([f"{i}{mark.strip()}" for mark, n in sizes.items() for i in range(n)], pa.large_string())

    def encode(self, texts: list[bytes]) -> tuple[pa.ListArray, pa.ListArray]:
        """Tokens of each text by both; none if the second does not keep the text's bytes."""
        strings = [text.decode() for text in texts]
        b = pa.array(self.b.encode(strings, num_threads=1), pa.list_(pa.int32()))
        joined = np.r_[0, np.cumsum(self.length_b[b.flatten().to_numpy()])][b.offsets.to_numpy()]
        data = b"".join(self.bytes_b.take(b.flatten()).to_pylist())
        kept = [bool(text) and data[start:end] == b" " + text for text, start, end in zip(texts, joined.tolist(), joined[1:].tolist())]
        a = pa.array([self.a.encode_ordinary(" " + text) if keep else [] for text, keep in zip(strings, kept)], pa.list_(pa.int32()))
        return a, b if all(kept) else pc.if_else(pa.array(kept), b, pa.scalar([], b.type))


@lru_cache(maxsize=2)
def _tokenizers(definition: bytes, model: bytes) -> Tokenizers:
    """One pair of tokenizers for each Python worker."""
    return Tokenizers(definition, model)


def token_ends(tokens: pa.ListArray, lengths: np.ndarray, name: str) -> pa.Table:
    """Where in the chunk each token ends, with its place among the chunk's tokens."""
    ends = pc.cumulative_sum(pa.array(lengths).take(tokens.flatten()))
    return pa.table({"end": ends, name: pa.array(np.arange(len(ends)))})


def align(tokens_a: pa.ListArray, tokens_b: pa.ListArray, lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each link, in order: places of its two tokens, and whether both end there."""
    ends = token_ends(tokens_a, lengths_a, "a").join(token_ends(tokens_b, lengths_b, "b"), "end", join_type="full outer", use_threads=False).sort_by("end")
    shared = pc.and_(ends["a"].is_valid(), ends["b"].is_valid())
    # Where one side has no end, its token goes on to its next end.
    return pc.fill_null_backward(ends["a"]).to_numpy(), pc.fill_null_backward(ends["b"]).to_numpy(), shared.to_numpy()


def group_digests(t: Tokenizers, a: np.ndarray, b: np.ndarray, link_a: np.ndarray, link_b: np.ndarray, shared: np.ndarray,
                  groups: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    last_a, last_b = link_a[shared], link_b[shared]  # the last token of each group on either side
    group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
    name_a, name_b = a + t.first_name[","], b + t.first_name[" ,"]
    name_a[last_a], name_b[last_b] = a[last_a] + t.first_name["|"], b[last_b] + t.first_name[";"]
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + np.r_[0, last_b + 1][group_a]] = name_a
    written[np.arange(len(b)) + (last_a + 1)[group_b]] = name_b
    text = t.names.take(pa.array(written))
    starts = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)
    edges = starts[np.r_[0, last_a + last_b + 2][np.r_[0, np.cumsum(groups)]]].tolist()
    data = memoryview(text.buffers()[2] or b"")
    return [hashlib.sha256(data[start:end - 1]).hexdigest() if end > start else "" for start, end in zip(edges, edges[1:])]


def aligned_chunks(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document: numbers of tokens, groups and links, the groups' digest, and its linked pairs with their ``times``.

    A pair is one number: the first token's id in the upper half, the second's in the lower.
    """
    files = []
    for path in (byte_file, piece_file):
        with open(path, "rb") as file:
            files.append(file.read())
    shared_files = docs.sparkSession.sparkContext.broadcast(tuple(files))
    schema = docs.select("doc_id").schema
    for name in NUMBERS:
        schema = schema.add(name, LongType())
    schema = schema.add("groups_sha256", "string").add("chunk", LongType()).add("pairs", ArrayType(LongType())).add("times", ArrayType(LongType()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = _tokenizers(*shared_files.value)
        for batch in batches:
            for row, texts in text_parts(batch["text"], CHUNK_BYTES, CHUNK_ROWS):
                tokens_a, tokens_b = t.encode(texts)
                link_a, link_b, shared = align(tokens_a, tokens_b, t.length_a, t.length_b)
                a, b = (x.flatten().to_numpy().astype(np.int64) for x in (tokens_a, tokens_b))
                document = tokens_a.value_parent_indices().to_numpy()[link_a].astype(np.int64)
                links, groups = (np.bincount(x, minlength=len(texts)) for x in (document, document[shared]))
                table = pa.table({"document": document, "pair": (a[link_a] << 32) + b[link_b]})
                counted = table.group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("document")
                ends = pa.array(np.r_[0, np.cumsum(np.bincount(counted["document"].to_numpy(), minlength=len(texts)))].astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, counted[name].combine_chunks()) for name in ("pair", "count_all")]
                numbers = [pc.list_value_length(tokens_a), pc.list_value_length(tokens_b), pa.array(groups), pa.array(links)]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, len(texts)), *(n.cast(pa.int64()) for n in numbers),
                    pa.array(group_digests(t, a, b, link_a, link_b, shared, groups), pa.string()),
                    pa.array(np.full(len(texts), uuid.uuid4().int >> 65, np.int64)), *lists,
                ], names=schema.names)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(read, schema)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in each chunk, as far as a batch holds it."""
    for batch in batches:
        flat = {"chunk": batch["chunk"].take(batch["pairs"].value_parent_indices()), "pair": batch["pairs"].flatten(), "times": batch["times"].flatten()}
        counted = pa.table(flat).group_by(["chunk", "pair"], use_threads=False).aggregate([("times", "sum")])
        yield from counted.rename_columns(["chunk", "pair", "times"]).to_batches()


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of every document.

    A pair's count is the number of its links in all documents. ``n_best`` counts the document's
    links whose pair has the highest count among all pairs of its second token, and ``count_sum``
    adds up the counts of all its links.
    """
    aligned = store(aligned_chunks(plain(docs, doc_id=id_col, text=text_col), byte_file, piece_file), "aligned-tokens")
    partial = store(aligned.select("chunk", "pairs", "times").mapInArrow(_count_pairs, "chunk long, pair long, times long"), "pair-counts")
    totals = partial.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    best = totals.groupBy("b").agg(F.max("count").alias("most"))
    known = totals.join(best, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("is_best"))
    wanted = partial.select("chunk", "pair").distinct().join(known, "pair")
    schema = StructType([field for field in aligned.schema if field.name not in ("chunk", "pairs", "times")]).add("n_best", "long").add("count_sum", "long")

    def look_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
        pairs, times = (documents[name].combine_chunks() for name in ("pairs", "times"))
        counts = counts.sort_by("pair")
        at = np.searchsorted(counts["pair"].to_numpy(), pairs.flatten().to_numpy())
        sums = []
        for name in ("is_best", "count"):
            values = counts[name].to_numpy().astype(np.int64)[at] * times.flatten().to_numpy()
            ends = np.cumsum(pc.list_value_length(pairs).to_numpy())
            sums.append(pa.array(np.diff(np.r_[0, np.cumsum(values)][ends], prepend=0)))
        return documents.drop_columns(["chunk", "pairs", "times"]).append_column("n_best", sums[0]).append_column("count_sum", sums[1])

    return aligned.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(look_up, schema)


def aligned_documents(spark: SparkSession, root: str, vocabulary_dir: str | None = None) -> DataFrame:
    """How the byte-level and the word-piece tokens of all documents lie on each other."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_documents(spark, root), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
