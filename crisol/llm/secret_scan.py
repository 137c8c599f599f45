"""Finding and redacting secrets, with built-in functions alone.

Three patterns find secrets by their form. Keys of unknown form are found by their randomness
(``crisol.llm.randomness``). Short tokens pass such tests by luck more often than long ones, so the
p-value that a token must reach is calibrated on the corpus for each encoding and length.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.llm.columns import let, prefix_scan, text_or_empty, with_struct_fields
from crisol.llm.randomness import detect_encoding, randomness_p_value


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose ``group`` is a secret if it is long enough. That group must end the match.

    A text is searched only if it has one of the ``hints``.
    """

    pattern: str
    group: int = 0
    min_chars: int = 0
    hints: tuple[str, ...] = ("",)


KNOWN_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
        hints=(":", "="),
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    "hex": SecretPattern("[0-9a-f]{24,}"),
}

RANDOM_KIND = "random"
SECRET_KINDS = [*KNOWN_PATTERNS, RANDOM_KIND]

# What is tested for randomness: long tokens, unless they are a plain word or number.
CANDIDATE_PATTERN = SecretPattern("[A-Za-z0-9+/_-]{20,}")
PLAIN_TOKEN_PATTERN = r"\A(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)\z"

# The p-values that calibration chooses from. Above the last, tokens are taken to be random.
P_VALUE_THRESHOLDS = (0.001, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5)

UTF32_BOM = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def find_secrets(
    docs: DataFrame, bars: Mapping[str, float], *, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each, in code points.

    They are ordered by start and then as in ``KINDS``, and ends are exclusive. The span of an
    assignment is its value, which is what redaction needs; with ``whole_matches`` it starts at the
    keyword. Spans of different kinds may overlap, but a random token is left out if the span before
    it covers it. ``bars`` come from ``calibrate``; tokens of a length and encoding that it lacks
    must reach the lowest bar. Nothing is shuffled.
    """
    bar_of = F.create_map(*(F.lit(part) for entry in bars.items() for part in entry))

    def is_random(match: Column) -> Column:
        def passes(tested: Column) -> Column:
            bar = F.try_element_at(bar_of.cast("map<string, double>"), tested.stratum)
            return tested.p >= F.coalesce(bar, F.lit(P_VALUE_THRESHOLDS[0]))

        return ~match.value.rlike(PLAIN_TOKEN_PATTERN) & let(
            _score_token(match.value), passes
        )

    def spans(rank: int, matches: Column) -> Column:
        ranked = F.transform(
            matches, lambda match: F.struct(match.start, F.lit(rank), match.end)
        )
        return ranked.cast("array<struct<start: int, rank: int, end: int>>")

    def listed(ordered: Column) -> Column:
        def is_news(span: Column, i: Column) -> Column:
            covered = F.coalesce(F.get(ordered, i - 1).end, F.lit(0))
            return (span.rank < SECRET_KINDS.index(RANDOM_KIND)) | (covered < span.end)

        def named(span: Column) -> Column:
            fields = F.struct(F.lit(SECRET_KINDS)[span.rank], span.start, span.end)
            return fields.cast("struct<kind: string, start: int, end: int>")

        return F.transform(F.filter(ordered, is_news), named)

    text = text_or_empty()
    found = [
        _find_matches(text, form, whole_matches) for form in KNOWN_PATTERNS.values()
    ]
    found.append(F.filter(_find_matches(text, CANDIDATE_PATTERN), is_random))
    ordered = F.sort_array(
        F.concat(*(spans(rank, each) for rank, each in enumerate(found)))
    )
    return with_struct_fields(docs, F.struct(let(ordered, listed).alias("secrets")))


def calibrate_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.05
) -> dict[str, float]:
    """For each encoding and length band, the lowest bar that keeps false discoveries that rare.

    Every distinct candidate of the corpus is tested once, and only a histogram is collected.
    """
    candidates = F.regexp_extract_all(
        text_or_empty(), F.lit(CANDIDATE_PATTERN.pattern), 0
    )
    histogram = (
        docs.select(F.explode(candidates).alias("token"))
        .filter(~F.col("token").rlike(PLAIN_TOKEN_PATTERN))
        .distinct()
        .select(F.inline(F.array(_score_token(F.col("token")))))
        .groupBy(
            "stratum",
            F.size(
                F.filter(F.lit(list(P_VALUE_THRESHOLDS)), lambda bar: F.col("p") >= bar)
            ),
        )
        .count()
    )
    passing = defaultdict(lambda: [0] * len(P_VALUE_THRESHOLDS))
    for stratum, n_bars_reached, n_tokens in histogram.collect():
        for bar in range(n_bars_reached):
            passing[stratum][bar] += n_tokens
    return {
        name: select_threshold(counts, false_discovery_rate)
        for name, counts in passing.items()
    }


def select_threshold(n_passing: list[int], false_discovery_rate: float) -> float:
    """The first of the ``BARS`` at which few enough of the passing tokens are not random.

    Random tokens have uniform p-values, so those above the last bar tell how many there are in
    all (Storey, "A Direct Approach to False Discovery Rates", 2002). Two standard errors are
    allowed for chance. Whatever else passes a lower bar is a false discovery.
    """
    n_random = (n_passing[-1] + 2 * math.sqrt(n_passing[-1] + 1)) / (
        1 - P_VALUE_THRESHOLDS[-1]
    )
    return next(
        bar
        for bar, n_tokens in zip(P_VALUE_THRESHOLDS, n_passing)
        if n_random * (1 - bar) >= (1 - false_discovery_rate) * n_tokens
    )


def redact_text(text: Column, secrets: Column, marker: str = "<SECRET>") -> Column:
    """The text with one marker for each stretch that secrets cover. Null stays null."""

    def gaps(wide: Column, reached: Column) -> Column:
        starts = F.array_append(secrets.start, F.length(text))
        bounds = F.arrays_zip(F.array_prepend(reached, 0), starts).cast(
            "array<struct<start: int, end: int>>"
        )
        outside = F.filter(
            bounds,
            lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == F.size(secrets)),
        )
        return F.transform(outside, lambda gap: characters(wide, gap.start, gap.end))

    # In UTF-32 a character is found without reading those before it.
    def characters(wide: Column, start: Column, end: Column) -> Column:
        piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(UTF32_BOM), piece), "UTF-32")

    reached = prefix_scan(secrets.end, F.greatest)
    pieces = let(
        F.encode(F.make_valid_utf8(text), "UTF-32"), lambda wide: gaps(wide, reached)
    )
    return F.when(F.size(secrets) > 0, F.array_join(pieces, marker)).otherwise(text)


def _score_token(token: Column) -> Column:
    """A token's ``p`` value, and its ``stratum``: the encoding and half-octave of its length."""
    band = F.floor(2 * F.log2(F.length(token)))
    return let(
        detect_encoding(token),
        lambda encoding: F.struct(
            F.concat_ws("/", encoding, band).alias("stratum"),
            randomness_p_value(token, encoding).alias("p"),
        ),
    )


def _find_matches(text: Column, form: SecretPattern, whole: bool = False) -> Column:
    """The ``value``, ``start`` and ``end`` of the leftmost matches that do not overlap.

    The lengths of the matches and of the gaps between them add up to their positions. The start is
    that of the value, or that of the ``whole`` match.
    """

    def describe(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, form.pattern, form.group)
        start = end - F.length(match if whole else value)
        return F.struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def locate(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, form.pattern)).otherwise(
            matches
        )
        steps = F.zip_with(
            F.slice(gaps, 1, F.size(matches)),
            matches,
            lambda a, b: F.length(a) + F.length(b),
        )
        return F.zip_with(matches, prefix_scan(steps, add), describe)

    hinted = F.exists(F.lit(list(form.hints)), lambda hint: text.contains(hint))
    searched = F.when(hinted, text).otherwise("")
    matches = let(F.regexp_extract_all(searched, F.lit(form.pattern), 0), locate)
    return F.filter(matches, lambda match: F.length(match.value) >= form.min_chars)
