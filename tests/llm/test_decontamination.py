import random
import re

import pytest

from crisol.llm.decontamination import find_contamination
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items):
    ngrams = [
        (item_id, item_tokens[i : i + 10])
        for item_id, text in items
        if (item_tokens := tokenize(text))
        for i in range(max(len(item_tokens) - 9, 1))
    ]
    for doc_id, text in rows:
        tokens, hit_positions, item_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            for i in (i for i, token in enumerate(tokens) if token == ngram[0]):
                if tokens[i : i + len(ngram)] == ngram:
                    hit_positions.update(range(i, i + len(ngram)))
                    item_ids.add(item_id)
        yield doc_id, len(tokens), len(hit_positions), sorted(
            map(str, item_ids - {None})
        ), bool(hit_positions)


@pytest.mark.parametrize("shard_bytes", [2**21, 200])
def test_contamination_matches_brute_force(spark, shard_bytes):
    rng = random.Random(12)
    first = generate_text(rng, 25)
    second = generate_text(rng, 14, "es")
    null_id_text = generate_text(rng, 11, "ru")
    items = [
        (10, first),
        (9, first),
        (9, second),
        (3, "Tiny, item"),
        (4, "?!"),
        (5, None),
    ]
    items += [(None, null_id_text), (10, first)]
    texts = [
        f"{generate_text(rng, 30_000)} {first.upper().replace(' ', ' -- ')}",
        f"{second} {second}. {generate_text(rng, 5)} {null_id_text}",
        " ".join(first.split()[3:12]),
        " ".join(first.split()[3:13]),
        "a tiny_item and a tiny",
        "item, but no tiny items",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "spans", "item_ids", "contaminated", "n_words"
    )
    result_df = find_contamination(
        docs_df, documents(spark, items, ITEM_SCHEMA), shard_bytes=shard_bytes
    )
    results = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert to_sorted_tuples(results) == to_sorted_tuples(
        brute_force_contamination(rows, items)
    )


def test_removes_contaminated_spans_from_text(spark):
    docs_df = documents(
        spark, [(1, "ñ: One two, THREE four! five"), (2, "one two"), (3, None)]
    )
    items_df = documents(spark, [(7, "one two three four")], ITEM_SCHEMA)
    results = (
        find_contamination(docs_df, items_df, n_words=3).orderBy("doc_id").collect()
    )
    assert [row.clean_text for row in results] == ["ñ: ! five", "one two", None]
    assert [list(map(tuple, row.spans)) for row in results] == [[(4, 23)], [], []]


def test_empty_tables(spark):
    empty_df = documents(spark, [], ITEM_SCHEMA)
    items_df = documents(spark, [(1, "a")], ITEM_SCHEMA)
    assert (
        not find_contamination(documents(spark, [(1, "a")]), empty_df)
        .first()
        .contaminated
    )
    assert find_contamination(documents(spark, []), items_df).collect() == []
