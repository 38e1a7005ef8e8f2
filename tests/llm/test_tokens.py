import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curio.llm import byte_bpe, packing, token_counts
from curio.llm.jobs import BYTE_RANKS, WORD_TOKENIZER, tokenizer_file

PARTS = [
    "aaaa", " ", "The", "ing", "\n\n", "  ", "'s", "'S", "é", "é", "ß", "中", "😀", "0", "12", "....",
    "==", "\x1c", "\xa0", "Σ", "İ", "<|endoftext|>", "<|ENDOFTEXT|>", "\x00", "한",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = ["".join(draw.choices(PARTS, k=draw.randint(0, 30))) for _ in range(1500)]
    return [None, "", "a" * 30_000, "x y " * 8_000, *made, *made[:50]]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, texts):
    ranks = tokenizer_file(BYTE_RANKS)
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={}
    )
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    ids = rows.select("text", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    for row in ids.select("*", byte_bpe.decode_tokens(F.col("ids"), ranks).alias("back")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")


def test_decoding_joins_characters_split_over_tokens_and_replaces_broken_ones():
    ranks = {bytes([b]): b for b in range(256)}
    decoder = byte_bpe.StreamDecoder(ranks)
    assert list(decoder.decode("é".encode())) == ["é"]
    assert "".join(decoder.decode(b"a\xc3")) == "a�"
    assert "".join(decoder.decode(b"b")) == "b"


def test_states_may_be_forgotten_at_any_time(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_STATES", 5)
    ranks = byte_bpe.parse_ranks(tokenizer_file(BYTE_RANKS))
    transducer = byte_bpe.Transducer(ranks)
    for word in (b"unbelievably", b" thereinafter", b"aaaaaaaaaaaaaaaaaaa"):
        merged = [ranks[p] for p in byte_bpe.merge_by_rank(word, ranks)]
        assert transducer.encode(word) == merged


def test_counts_equal_the_library(spark, texts):
    definition = tokenizer_file(WORD_TOKENIZER).decode()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in rows.select("text", token_counts.count_tokens(F.col("text"), definition).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_packing_keeps_every_token_and_shrinks_sequences(spark):
    sizes = [0, None, 1, 7, 8, 9, 25, 3, 3, 3, 100]
    docs = spark.createDataFrame(list(enumerate(sizes)) + [(3, 7)], "doc_id int, n_tokens int")
    packed = packing.pack(docs, costs={4: 5, 8: 9, 16: 20}, shard_pieces=1000).toPandas()
    totals = packed.groupby("doc_id").length.sum().to_dict()
    assert totals == {i: (n or 0) + 1 + (8 if i == 3 else 0) for i, n in enumerate(sizes)}
    for _, own in packed.groupby("sequence_id"):
        own = own.sort_values("position")
        assert list(own.position) == [0, *own.length.cumsum()[:-1]]
        size, used = own.sequence_length.iloc[0], own.length.sum()
        assert size == min(n for n in (4, 8, 16) if n >= used)


def test_a_piece_goes_where_it_leaves_the_least_room():
    numbers, offsets, sizes = packing.place([6, 5, 3, 2], {8: 8})
    assert (numbers, offsets, sizes) == ([0, 1, 1, 0], [0, 0, 5, 6], [8, 8])


def test_packing_equals_a_search_through_all_open_sequences():
    draw, costs = random.Random(2), {8: 10, 16: 17, 32: 40}
    for _ in range(50):
        lengths = sorted((draw.randint(1, 32) for _ in range(60)), reverse=True)
        used, opened, touched, numbers = [], [], [], []
        for i, length in enumerate(lengths):
            fitting = [n for n in range(len(used)) if opened[n] - used[n] >= length]
            if fitting:  # least room first, then the sequence that was filled last
                number = min(fitting, key=lambda n: (opened[n] - used[n], -touched[n]))
            else:
                left, number = sum(lengths[i:]), len(used)
                sizes = [n for n in costs if n >= length]
                opened.append(min(sizes, key=lambda n: costs[n] / min(n, left)))
                used.append(0)
                touched.append(0)
            used[number] += length
            touched[number] = i
            numbers.append(number)
        found, _, shrunk = packing.place(lengths, costs)
        assert found == numbers
        assert shrunk == [min(n for n in costs if n >= u) for u in used]


def test_repeated_rows_are_dealt_to_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "COPIES_AT_ONCE", 7)
    docs = spark.createDataFrame([(None, 3)] * 1000 + [(1, 3)], "doc_id long, n_tokens int")
    packed = packing.pack(docs, costs={16: 16}, shard_pieces=100).toPandas()
    assert len(packed) == 1001 and packed.doc_id.notna().sum() == 1
    shards = (packed.sequence_id // 2**32).value_counts()
    assert len(shards) == 11 and shards.max() < 200
    assert packing.pack(docs.limit(0)).count() == 0
