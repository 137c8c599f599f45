import random

from pyspark.sql import functions as F

from crisol.llm.unit_dedup import PARAGRAPH, remove_repeated_units
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def kept(docs_df, **options):
    return to_sorted_tuples(
        remove_repeated_units(docs_df, **options)
        .select("doc_id", "kept_text")
        .collect()
    )


def brute_force_line_dedup(rows):
    seen = set()

    def is_duplicate(line):
        n_before = len(seen)
        seen.add(tuple(line.lower().split()))
        return len(seen) == n_before

    for doc_id, text in sorted(rows):
        yield doc_id, "".join(
            line for line in text.splitlines(True) if not is_duplicate(line)
        )


def test_line_deduplication_matches_brute_force(spark):
    rng = random.Random(24)
    lines = [generate_text(rng, rng.randint(1, 30), "es") for _ in range(150)]
    formatters = [str, str.upper, lambda line: line.replace(" ", " \t") + "\r"]
    rows = [
        (
            n,
            "".join(
                f"{rng.choice(formatters)(line)}\n"
                for line in rng.choices(lines, k=n % 9)
            ),
        )
        for n in range(80)
    ]
    expected = brute_force_line_dedup(rows)
    assert kept(documents(spark, rows[::-1]), wrap_words=None) == to_sorted_tuples(
        expected
    )


def test_removes_duplicate_lines_and_texts_of_any_length(spark):
    rng = random.Random(26)
    lines = {n: generate_text(rng, n) for n in range(1, 25)}
    embedded_copies = [
        (100 + n, f"head {n}\n{line}\nfoot {n}") for n, line in lines.items()
    ]
    exact_copies = [(200 + n, line) for n, line in lines.items()]
    expected = [
        *lines.items(),
        *((100 + n, f"head {n}\nfoot {n}") for n in lines),
        *((200 + n, "") for n in lines),
    ]
    assert kept(
        documents(spark, [*exact_copies, *embedded_copies, *lines.items()])
    ) == to_sorted_tuples(expected)


def test_short_line_matching_suffix_of_earlier_line_is_kept_once(spark):
    words = generate_text(random.Random(27), 60).split()
    suffixes = {n: " ".join(words[-n:]) for n in range(1, 20)}
    first_occurrences = [(0, " ".join(words)), *suffixes.items()]
    docs_df = documents(
        spark,
        [*first_occurrences, *((100 + n, suffix) for n, suffix in suffixes.items())],
    )
    assert kept(docs_df) == to_sorted_tuples(
        [*first_occurrences, *((100 + n, "") for n in suffixes)]
    )


def test_removes_duplicate_line_but_keeps_preceding_short_phrase(spark):
    rng = random.Random(28)
    phrase = generate_text(rng, 16)
    footer = generate_text(rng, 3)
    lines = [f"{generate_text(rng, 30, 'ru')} {n} {phrase}\n" for n in range(20)]
    rows = [(n, line + footer) for n, line in enumerate(lines)]
    assert kept(documents(spark, rows)) == to_sorted_tuples(
        [rows[0], *enumerate(lines[1:], 1)]
    )


def test_removed_offsets_refer_to_original_text(spark):
    rows = [
        (2, "😀 own\nSAME \t line\r\nok 2\nsame line"),
        (1, "ok\nSame line\nno\nsame line\nend"),
    ]
    results = (
        remove_repeated_units(documents(spark, rows), min_words=2)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in results] == [
        "ok\nSame line\nno\nend",
        "😀 own\nok 2\n",
    ]
    assert [list(map(tuple, row.removed)) for row in results] == [
        [(16, 26)],
        [(9, 22), (27, 36)],
    ]


def test_deduplicates_passage_within_line_keeping_first_occurrence(spark):
    rng = random.Random(25)
    passages = [generate_text(rng, 48) for _ in range(100)]
    rows = [
        (
            n,
            f"{generate_text(rng, 30, 'ru')} {passages[n % 100]} {generate_text(rng, 30, 'ru')}",
        )
        for n in range(300)
    ]
    for row in remove_repeated_units(documents(spark, rows)).collect():
        original = rows[row.doc_id][1]
        if row.doc_id < 100:
            assert row.kept_text == original
        else:
            ((start, end),) = row.removed
            removed = original.encode()[start:end].decode()
            assert (
                removed.strip() in passages[row.doc_id % 100]
                and len(removed.split()) >= 20
            )
            assert row.kept_text == original.replace(removed, "")


def test_prioritizes_by_rank_then_doc_id_with_nulls_last(spark):
    rows = [(1, "a\nb", None), (2, "a\nc", 5), (3, "c\na", 1), (None, "a\nd", 1)]
    docs_df = documents(spark, rows, "doc_id long, text string, age int")
    expected = [(1, "b"), (2, ""), (3, "c\na"), (None, "d")]
    assert kept(docs_df, min_words=1, rank=F.col("age")) == expected


def test_deduplicates_paragraphs(spark):
    docs_df = documents(spark, [(1, "a\nb\n\nc"), (2, "a b\n \n\na\n\nc\nd")])
    assert kept(docs_df, unit=PARAGRAPH, min_words=1) == [
        (1, "a\nb\n\nc"),
        (2, "a\n\nc\nd"),
    ]


def test_removes_short_duplicate_paragraph_but_not_individual_lines(spark):
    docs_df = documents(spark, [(1, "a\nb\n\nc"), (2, "a\nb\n\nb\nc")])
    assert kept(docs_df, unit=PARAGRAPH) == [(1, "a\nb\n\nc"), (2, "b\nc")]


def test_deduplicates_shared_footer_and_very_long_text(spark):
    rng = random.Random(15)
    footer = generate_text(rng, 20)
    long_text = "".join(f"{generate_text(rng, 25)} {n}\n" for n in range(20_000))
    rows = [(n, f"text {n}\n{footer}") for n in range(300)] + [(300, long_text * 2)]
    expected = [rows[0], *((n, f"text {n}\n") for n in range(1, 300)), (300, long_text)]
    assert kept(documents(spark, rows)) == to_sorted_tuples(expected)


def test_preserves_text_of_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()),
        "rank",
        "firsts",
        "removed",
        "kept_text",
    )
    assert kept(docs_df) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_tables_without_words(spark):
    assert kept(documents(spark, [])) == []
    assert kept(documents(spark, [(1, None), (2, " ")])) == [(1, ""), (2, " ")]
