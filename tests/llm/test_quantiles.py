import math
import random

import pytest

from crisol.llm.quantiles import RELATIVE_ERROR, merge, quantiles, build_sketch

RANKS = [0.01, 0.25, 0.5, 0.75, 1.0]


def test_merged_sketches_approximate_global_quantiles(spark):
    rng = random.Random(26)
    values = [0.0] * 100 + [rng.lognormvariate(0, 3) for _ in range(3000)]
    values_df = spark.createDataFrame(
        [(n % 7, value) for n, value in enumerate(values)], ["part", "x"]
    )
    merged_df = merge(build_sketch(values_df, ["part"], "x"), [])
    result = quantiles(merged_df, [], RANKS).first()

    expected = [sorted(values)[math.ceil(rank * len(values)) - 1] for rank in RANKS]
    assert result.n == len(values) and result.quantiles == pytest.approx(
        expected, rel=RELATIVE_ERROR
    )
    assert sorted(merged_df.collect()) == sorted(
        build_sketch(values_df.repartition(2), [], "x").collect()
    )
