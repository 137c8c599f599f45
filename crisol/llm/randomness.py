"""Statistical randomness tests for tokens, implemented as column expressions.

Each test checks whether a token could have been drawn uniformly from the alphabet of its encoding.
Random keys pass, with uniformly distributed p-values. Names, paths and patterns cluster near zero.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from crisol.llm.columns import let, total

# Ordered smallest first. A token's encoding is the first one that contains all its characters.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")

# Abramowitz and Stegun 7.1.28: this polynomial to the power -16 approximates erfc within 3e-7.
ERFC_COEFFICIENTS = (
    1.0,
    0.0705230784,
    0.0422820123,
    0.0092705272,
    0.0001520143,
    0.0002765672,
    0.0000430638,
)


def detect_encoding(token: Column) -> Column:
    """Return the name of the token's encoding, or null if no alphabet matches."""
    matches = (
        F.when(F.btrim(token, F.lit(alphabet)) == "", name)
        for name, alphabet in ALPHABETS.items()
    )
    return F.coalesce(*matches)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the minimum p-value across all tests, with the Sidak correction applied."""
    alphabets = F.create_map(
        *(F.lit(item) for entry in ALPHABETS.items() for item in entry)
    )

    def run_tests(alphabet: Column) -> Column:
        midpoint = (F.length(alphabet) + 1) / 2
        centred = F.transform(
            F.split(token, ""), lambda c: F.instr(alphabet, c) - midpoint
        )
        return let(centred, lambda values: combine_p_values(alphabet, values))

    def combine_p_values(alphabet: Column, values: Column) -> Column:
        p_values = [
            _symbol_uniformity_p_value(token, alphabet),
            _class_uniformity_p_value(token, alphabet),
            _runs_p_value(values),
            _serial_correlation_p_value(values, F.length(alphabet)),
        ]
        return 1 - F.pow(1 - F.least(*p_values), len(p_values))

    return F.when(encoding.isNotNull(), let(alphabets[encoding], run_tests)).otherwise(
        0.0
    )


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on the symbol frequencies."""
    n, k = F.length(token), F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.pow(n - F.length(F.replace(token, symbol)), 2),
    )
    return _chi_squared_tail(total(squared_counts) * k / n - n, k - 1)


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on the ``CHARACTER_CLASSES`` frequencies, which suits short tokens."""
    scale = F.length(token) / F.length(alphabet)
    class_counts = (
        F.struct(
            F.regexp_count(token, F.lit(pattern)).alias("seen"),
            (F.regexp_count(alphabet, F.lit(pattern)) * scale).alias("due"),
        )
        for pattern in CHARACTER_CLASSES
    )

    def compute_p_value(cells: Column) -> Column:
        terms = F.transform(
            cells, lambda cell: F.pow(cell.seen - cell.due, 2) / cell.due
        )
        return _chi_squared_tail(total(terms), F.size(cells) - 1)

    return let(
        F.filter(F.array(*class_counts), lambda cell: cell.due > 0), compute_p_value
    )


def _runs_p_value(values: Column) -> Column:
    """Apply a runs test: adjacent symbols should cross the alphabet's midpoint half the time."""
    signs = F.transform(_neighbour_products(values), lambda product: F.signum(product))
    return _normal_tails(total(signs) / F.sqrt(F.size(values) - 1))


def _serial_correlation_p_value(values: Column, n_symbols: Column) -> Column:
    """Test for lag-1 autocorrelation between symbols."""
    variance = (n_symbols * n_symbols - 1) / 12
    return _normal_tails(
        total(_neighbour_products(values)) / variance / F.sqrt(F.size(values) - 1)
    )


def _neighbour_products(values: Column) -> Column:
    return F.transform(
        F.slice(values, 2, F.size(values)), lambda value, i: value * values[i]
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    z = (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    return let(z, lambda z: 0.5 + F.signum(z) * (_normal_tails(z) - 1) / 2)


def _normal_tails(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""

    def erfc(x: Column) -> Column:
        return F.pow(
            reduce(lambda acc, coef: acc * x + coef, reversed(ERFC_COEFFICIENTS)), -16
        )

    return let(F.abs(z) / math.sqrt(2), erfc)
