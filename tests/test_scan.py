"""The blocked running sum equals a plain serial running sum, also with one very hot key."""

import random

import pytest

from counterline.operators.scan import sum_before


@pytest.mark.parametrize("blocks", [1, 7, 40])
def test_sum_before_matches_serial(spark, blocks):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 1, 1, 1, 2, 3, None]), rng.randint(1, 5)) for i in range(4000)]
    df = spark.createDataFrame(rows, "seq long, item long, v long")
    got = {r.seq: r.s for r in sum_before(df, ["item"], "seq", {"s": "v"}, blocks=blocks).collect()}
    running, want = {}, {}
    for seq, item, v in rows:
        want[seq] = running.get(item, 0)
        running[item] = running.get(item, 0) + v
    assert got == want
