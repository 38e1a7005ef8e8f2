import itertools
import random

import numpy as np
import pytest

from curio.llm import shingle_join
from curio.llm.components import smallest_members


def by_comparing_all(rows, shingle_words=4, percent=85):
    """n_shingles and component of each document, from all pairs of sets."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        count = max(len(words) - shingle_words + 1, min(len(words), 1))
        sets.append({tuple(words[i : i + shingle_words]) for i in range(count)})
    links = [
        (i, k) for (i, a), (k, b) in itertools.combinations(enumerate(sets), 2)
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    left, right = np.array(links or [(0, 0)]).T
    label = smallest_members(len(rows), left, right)
    lowest = {}
    for (doc_id, _), own in zip(rows, label):
        lowest[own] = min(doc_id, lowest.get(own, doc_id))
    return sorted((doc_id, len(s), lowest[own]) for (doc_id, _), s, own in zip(rows, sets, label))


def made_texts():
    """Texts of few words up to hundreds, with copies of copies that drift away."""
    draw = random.Random(6)
    for size in [5, 8, 9, 10, 11, 14, 20, 40, 90, 300]:
        for _ in range(3):
            words = [f"w{draw.randrange(500)}" for _ in range(size)]
            for _ in range(9):
                yield " ".join(words)
                for _ in range(1 + size // draw.choice([40, 80])):
                    place = draw.randrange(len(words))
                    if draw.random() < 0.5:
                        words[place] = f"W{draw.randrange(500)}"
                    else:
                        words[place:place] = ["new"]


@pytest.mark.parametrize("cell", [4096, 2])
def test_components_equal_those_of_comparing_all(spark, cell):
    texts = [*made_texts(), "one", "ONE", "one two three", "", "", None, "\t \x0b", "é É", "É É"]
    ids = random.Random(7).sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, size int")
    found = shingle_join.similar_documents(docs, cell=cell)
    assert sorted(map(tuple, found.collect())) == by_comparing_all(rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(50)))
    rows = [(None, text), (5, text), (5, text), (3, text + " end"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shingle_join.similar_documents(docs).collect()
    assert sorted(map(str, found)) == sorted(
        f"Row(doc_id={i}, n_shingles={n}, component_id={c})"
        for i, n, c in [(None, 47, 3), (5, 47, 3), (5, 47, 3), (3, 48, 3), (None, 0, None)]
    )
    assert shingle_join.similar_documents(docs.limit(0)).collect() == []


def test_similar_sets_always_share_a_tile():
    draw = np.random.default_rng(8)
    tiling = shingle_join.Tiling(85)
    for size in [6, 7, 12, 13, 30, 100, 999, 4000]:
        for _ in range(40):
            whole = np.unique(draw.integers(0, 2**64, size * 2, dtype=np.uint64))
            shared = draw.permutation(whole)[:size]
            room = int(size * 100 / 85) - size
            extra = draw.integers(0, room + 1)
            left = np.sort(np.r_[shared, draw.integers(0, 2**64, extra, dtype=np.uint64)])
            right = np.sort(np.r_[shared, draw.integers(0, 2**64, room - extra, dtype=np.uint64)])
            assert set(tiling.tiles(left).tolist()) & set(tiling.tiles(right).tolist())
