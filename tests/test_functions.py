"""Tests for scalar column expressions."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from crisol.functions import sql
from crisol.functions.codes import barcode_status, normal_code
from crisol.functions.csv_text import cell_values, count_cells, ends_within_quotes
from crisol.functions.derived import size_suffix, video_id
from crisol.functions.measures import MEASURES
from crisol.functions.survivorship import Rule
from crisol.functions.values import fingerprint, is_blank, estimate_row_bytes
from tests.support import to_dicts, evaluate, make_dataframe

EXAMPLES = {
    is_blank: {None: True, "": True, "NA": True, "na": False, "NA ": False, " ": False},
    size_suffix: {
        "Frasco. Medidas: 3 x 4. Medidas 2": "Medidas: 3 x 4. Medidas 2",
        "ñSubMedidas 1": "Medidas 1",
        "Frasco, medidas 3": "Frasco, medidas 3",
        "": "",
    },
    video_id: {
        "https://www.video.example/watch?v=abcdefghijk": "abcdefghijk",
        "http://clip.example/abc_efg-ijk?t=10": "abc_efg-ijk",
        "https://video.example/watch?v=abcdefghijk&list=ABCDEFGHIJK": "ABCDEFGHIJK",
        "https://clip.example/abcdefghij": "https://clip.example/abcdefghij",
        "https://clip.example/abcdefghijk\n": "https://clip.example/abcdefghijk\n",
        "https://other.example/abcdefghijk": "https://other.example/abcdefghijk",
        "": "",
    },
    normal_code: {
        " 00201.0 ": "201",
        "201.0.0": "201.0",
        "201\t": "201\t",
        "000": "",
        "A0": "A0",
    },
    barcode_status: {
        "4006381333931": "valid",
        "4006381333932": "bad_check",
        "4006381333931\n": "malformed",
        "0000000000000": "malformed",
        "NA": "missing",
        None: "missing",
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    expected = EXAMPLES[function]
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


def test_measures_require_positive_numbers_and_known_units(spark):
    expected_grams = {
        ("2,5", " kg "): 2500.0,
        ("7", "G"): 7.0,
        ("0", "G"): None,
        ("1e3", "G"): None,
    }
    expected_grams |= {("3", "oz"): None, (None, "G"): None}
    df = make_dataframe(
        spark,
        ({"pesobruto": number, "unidadpeso": unit} for number, unit in expected_grams),
    )
    result_df = df.select(MEASURES["weight_g"].value().alias("grams"))
    assert [row["grams"] for row in to_dicts(result_df)] == list(
        expected_grams.values()
    )


@pytest.mark.parametrize("rule", Rule)
def test_every_survivorship_rule_is_associative(spark, rule):
    values = [None, "", "NA", "x", "y"]
    triples_df = make_dataframe(
        spark, (dict(zip("abc", triple)) for triple in product(values, repeat=3))
    )
    left_fold = rule.survivor(rule.survivor("a", "b"), "c")
    right_fold = rule.survivor("a", rule.survivor("b", "c"))
    assert triples_df.filter(f"NOT {left_fold} <=> {right_fold}").isEmpty()


def reference_parse_line(line):
    """Parse a CSV line character by character; return its cells and whether a quote is unclosed."""
    cells, state, remaining = [""], "start", list(line)
    while remaining:
        character = remaining.pop(0)
        if state == "quoted":
            if character == "\\" and remaining[:1] in (['"'], ["\\"]):
                cells[-1] += remaining.pop(0)
            elif character == '"':
                state = "closed"
            else:
                cells[-1] += character
        elif character == ",":
            cells, state = [*cells, ""], "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state != "closed":
            cells[-1], state = cells[-1] + character, "plain"
    return [cell or None for cell in cells], state == "quoted"


def test_csv_parsing_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('🌸,"\\', repeat=length)
    ]
    parsed = zip(
        evaluate(spark, cell_values, lines), evaluate(spark, ends_within_quotes, lines)
    )
    assert dict(zip(lines, parsed)) == {
        line: reference_parse_line(line) for line in lines
    }
    assert evaluate(spark, count_cells, lines) == [
        len(reference_parse_line(line)[0]) for line in lines
    ]


def test_large_cell_with_many_escapes_is_fully_parsed(spark):
    line = '1,"' + 'x\\"' * 100_000 + '",2'
    assert evaluate(spark, cell_values, [line]) == [["1", 'x"' * 100_000, "2"]]


def test_sql_identifiers_and_literals_round_trip(spark):
    special_chars = "a.b `c` 'd' \\"
    result_df = spark.range(1).selectExpr(
        f"{sql.literal(special_chars)} AS {sql.quoted(special_chars)}"
    )
    assert to_dicts(result_df) == [{special_chars: special_chars}]


def test_fingerprint_distinguishes_element_boundaries(spark):
    arrays = [["a", "b"], ["ab", ""], ["", "ab"], ['a","b'], ["a,b"]]
    df = make_dataframe(spark, ({"values": values} for values in arrays))
    assert df.select(fingerprint(F.col("values"))).distinct().count() == len(arrays)


def test_row_size_estimate_includes_nested_values(spark):
    df = make_dataframe(
        spark, [{"id": 1, "nested": {"texts": [["é" * 500, None], ["x" * 1000]]}}]
    )
    assert 2000 < df.select(estimate_row_bytes(df.schema)).first()[0] < 2500
