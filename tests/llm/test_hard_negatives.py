import numpy as np
import pytest
from pyspark.sql import functions as F

from curio.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, angles int"


def by_scoring_all(rows, positives=5, negatives=3):
    """Every anchor against every other row, in plain Python."""
    found = []
    for a, label, vector in rows:
        if a % 3:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, own) for i, own, v in rows if i != a)
        for p, positive, _ in [r for r in scored if r[2] == label][:positives]:
            inside = [r for r in scored if r[2] != label and -50 * p <= -100 * r[0] <= -95 * p]
            found += [(a, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread, block", [(3, 10_000), (40, 100)])
def test_negatives_equal_those_of_scoring_all(spark, spread, block):
    draw = np.random.default_rng(4)
    centres = draw.integers(-200, 200, (5, 8))
    labels = draw.integers(0, 4, 400)
    made = centres[draw.integers(0, 5, 400)] + draw.integers(-spread, spread + 1, (400, 8))
    made[::40], made[1::40] = 0, made[2]
    rows = [(i, int(label), [float(x) for x in v]) for i, (label, v) in enumerate(zip(labels, made))]
    odd = [(1000, None, [1.0] * 8), (1002, 1, None), (None, 1, [1.0] * 8), rows[3], rows[9]]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 3 == 0, block=block)
    assert sorted(map(tuple, found.collect())) == by_scoring_all(rows)


def test_tables_without_rows_or_with_one_label(spark):
    for rows in ([], [(i, 1, [float(i)], 0) for i in range(9)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert hard_negatives.hard_negatives(table, F.col("vec_id") % 3 == 0).collect() == []


def test_bounds_hold_for_every_pair():
    import pyarrow as pa

    draw = np.random.default_rng(5)
    vectors = draw.integers(-300, 300, (900, 6)).astype(float)
    vectors[:20] = 0
    references = hard_negatives.reference_directions(vectors)
    angles = hard_negatives.angles_to(vectors, references)
    table = pa.table({"vec_id": np.arange(900), "label": np.arange(900) % 2, "vector": list(vectors), "angles": list(angles)})
    slices = hard_negatives._Slices(table)
    least, most = slices.bounds(vectors, angles)
    scores = vectors @ slices.vectors.T
    for s, (begin, end) in enumerate(zip(slices.begin, slices.end)):
        assert (scores[:, begin:end] >= least[:, s, None]).all() and (scores[:, begin:end] <= most[:, s, None]).all()
