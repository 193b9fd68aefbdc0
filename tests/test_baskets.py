import random
import re
from collections import Counter
from itertools import permutations

import pytest

from stockyard.operators.warehouse import baskets
from tests.support import rows, table
from tests.test_plans import explain_plan


@pytest.mark.parametrize("n_large", [0, 3])
def test_pair_counts_are_exact_and_shuffle_partitions_scale_with_volume(
    spark, monkeypatch, n_large
):
    rng = random.Random(1)
    plans = []
    original_materialize = baskets.materialize
    documents = [
        ["hot", "warm", *rng.sample("ABCDEFGHIJKLMNOP", rng.randrange(3, 7))]
        for _ in range(30)
    ]
    lines = [
        {"doc_id": str(n), "product_code": c, "quantity": 1}
        for n, codes in enumerate(documents)
        for c in codes
    ]
    monkeypatch.setattr(baskets, "_ROWS_PER_TASK", 20, raising=False)
    monkeypatch.setattr(
        baskets,
        "materialize",
        lambda df: plans.append(explain_plan(df)) or original_materialize(df),
    )

    pairs_df = baskets.find_copurchased_products(
        table(spark, "raw_sales", lines), n_large
    )
    pair_counts = Counter(
        pair for codes in documents for pair in permutations(codes, 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
    assert rows(pairs_df, "product_code", "other_code", "pair_documents") == expected
    assert (
        max(map(int, re.findall(r"hashpartitioning\(a#\d+, b#\d+, (\d+)\)", plans[0])))
        >= 20
    )


def test_empty_sales_returns_no_pairs(spark):
    assert (
        baskets.find_copurchased_products(table(spark, "raw_sales", [])).collect() == []
    )
