"""The text similarity search returns the same pairs as a brute-force comparison."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from crisol.operators.similarity import BUCKET_SPLIT_THRESHOLD, find_similar_pairs
from tests.support import to_multiset, make_dataframe


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def mistyped(rng, text):
    """Return the text with up to two random typos. Both names and typos are synthetic."""
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "A", "ñ", "🌸"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("crowded_bucket", [BUCKET_SPLIT_THRESHOLD, 2])
def test_similar_pairs_match_brute_force(spark, crowded_bucket):
    rng = random.Random(11)
    originals = [
        "CREMA",
        "LABIAL MATE",
        "AAAAAAAAAAAA",
        "EAU DE TOILETTE NOCHE AZUL 100 ML",
    ]
    blocks = {
        "typos": {mistyped(rng, text) for text in originals for _ in range(40)},
        "short": {
            "".join(text) for size in range(1, 6) for text in product("AB", repeat=size)
        },
        "numbered": {
            f"{'ESTUCHE DE REGALO ' * 4}{number**2:04d}" for number in range(25)
        },
    }
    expected = Counter(
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= 2
    )
    rows = (
        {"block": block, "text": text}
        for block, texts in blocks.items()
        for text in texts
    )
    pairs_df = find_similar_pairs(make_dataframe(spark, rows), crowded_bucket)
    assert (
        to_multiset(
            pairs_df.selectExpr("block", "a.text AS a", "b.text AS b", "distance")
        )
        == expected
    )
