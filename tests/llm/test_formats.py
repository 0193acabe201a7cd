import hashlib
import os
import random
import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm import bpe, chat, packing, sharding

VOCABULARIES = os.environ["TOKENIZER_DIR"]


def test_encoding_remembers_a_bounded_number_of_matches(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    with open(os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    codec = bpe.ByteBpe(ranks)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(8)
    for _ in range(3):
        drawn = ["".join(rng.choices("theins' \n.\u00e9\u4e2d0", k=rng.randint(0, 300))) + "in" * rng.randint(0, 60) for _ in range(200)]
        for text, ids in zip(drawn, codec.encode(drawn)):
            assert np.frombuffer(ids, "<i4").tolist() == library.encode_ordinary(text)
        assert len(codec.known) <= 50


def test_decoding_keeps_nulls_and_empty_lists():
    lists = pa.array([[0], None, [1, 2], [], None, [2]], pa.list_(pa.int32()))
    tokens = pa.array([b"a", b"\xc3", b"\xa9b"])
    assert bpe.decode(lists, tokens).to_pylist() == [b"a", None, b"\xc3\xa9b", b"", None, b"\xa9b"]
    assert bpe.decode(lists.slice(1, 3), tokens).to_pylist() == [None, b"\xc3\xa9b", b""]
    assert bpe.decode(lists.slice(3, 2), tokens).to_pylist() == [b"", None]


def test_bins_hold_every_piece_once():
    lengths = np.random.default_rng(0).integers(1, 41, 3000)  # small pieces leave little open
    bins, offset = packing.place_pieces(lengths, 100)
    order = np.lexsort((offset, bins))
    ends = offset + lengths
    first = np.r_[True, np.diff(bins[order]) != 0]
    assert (offset[order][first] == 0).all() and (offset[order][1:] == ends[order][:-1])[~first[1:]].all()
    assert ends.max() <= 100 and bins.max() + 1 <= np.ceil(lengths.sum() / 100) + 1


def test_best_filling_is_the_best_subset_sum():
    counts = packing.Counter({7: 2, 5: 1, 3: 3})
    sums = {7 * a + 5 * b + 3 * c for a, b, c in product(range(3), range(2), range(4))}
    for room in range(30):
        chosen = packing.best_filling([7, 5, 3], counts, room)
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[length] for length, n in chosen.items())


def test_documents_of_one_id_are_packed_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    copies = spark.range(400).select(F.lit(7).alias("doc_id"), F.lit("a few words").alias("text"))
    pieces = packing.pack_documents(copies, os.path.join(VOCABULARIES, "word_bpe_49k.json")).toPandas()
    assert len(pieces) == 400 and not pieces.duplicated(["sequence_id", "offset"]).any()
    assert (pieces.sequence_id // 2**32).nunique() == 8


def test_words_get_the_ids_of_the_library():
    file = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    with open(file, encoding="utf-8") as definition:
        words = packing.WordTokenizer(definition.read())
    library = Tokenizer.from_file(file)
    # Made up: special tokens in any case, accents as marks of their own, and odd punctuation.
    odd = ["a <|ENDOFTEXT|> b<|endoftext|>, C", "J\u030c T\u0308 \u030c J\u030c. Te\u0301,", "Don't, DON'T. dogs' 'S, x'll.) (it's)!?", "A.B, \u00c9t\u00e9. 12., ...#$", "a\tB.\r\nC,\u00a0D.\u2028E", "<|x|>. <||>", "\u0130I. \u212a,"]
    rng = random.Random(5)
    drawn = ["".join(rng.choices("aBsSlLtT'.,!<|> \n1\u030c\u0301\u00c9\u4e2d", k=60)) for _ in range(2000)]
    for text, ids in zip(odd + drawn, words.encode(odd + drawn)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_tokenizing_remembers_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    file = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    with open(file, encoding="utf-8") as definition:
        words = packing.WordTokenizer(definition.read())
    library = Tokenizer.from_file(file)
    rng = random.Random(9)
    letters = "theinsTHEINS" + "".join(chr(i) for i in range(0xc0, 0x100))  # with two signs that are no letters
    for _ in range(3):
        drawn = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) + rng.choice(["", "", ".", "9"]) for _ in range(20)) for _ in range(200)]
        for text, ids in zip(drawn, words.encode(drawn)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(words.known) <= 50


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int"))).alias("text"))
    placed = sharding.place_in_shards(sharding.order_keys(rows).checkpoint(), 7).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 20_000 and sizes.max() < 1.02 * sizes.mean() and sizes.min() > 0.98 * sizes.mean()
    assert all(sorted(group) == list(range(len(group))) for _, group in placed.groupby("shard").slot)


# Made up: turns with nulls, and texts that hold the template's own marks.
TURNS = [
    (1, 1, "assistant", "a<|im_end|>&lt;|b"), (1, 0, "user", "hi"), (1, 2, "user", None), (1, 3, "assistant", "last"),
    (2, None, None, "no role"), (3, 0, "assistant", ""), (3, 0, "assistant", ""),
]


def test_chat_reads_back_and_masks_replies(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    segments = chat.expand_targets(turns)
    found = {r.conv_id: r for r in chat.read_back(segments).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\na<|im_end|>&lt;|b\nuser\n\nassistant\nlast\n").hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(b"a<|im_end|>&lt;|blast").hexdigest() and found[1].loss_chars == 21
    assert (found[2].n_turns, found[2].loss_chars, found[3].n_turns) == (1, 0, 2)
    second = [r for r in chat.render_examples(segments).collect() if (r.conv_id, r.example) == (1, 2)][0]
    assert len(re.findall(re.escape(chat.TURN_START), second.context)) == 3 and second.reply == "last"
    assert chat.read_back(chat.expand_targets(turns.filter("false"))).count() == 0
