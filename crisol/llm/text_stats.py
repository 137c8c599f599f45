"""Text statistics as column expressions that need no shuffle.

Words are delimited by ASCII whitespace.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crisol.llm.columns import let, total

SYMBOL_PATTERN = "[#*$%&|<>]"


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def split_nonblank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def count_characters(text: Column, character_class: str) -> Column:
    return F.length(
        F.array_join(F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0), "")
    )


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda array: F.size(array) - F.size(F.array_distinct(array)))


def count_words_in_repeats(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of ``width`` words that occur more than once in the text.

    ``words`` is evaluated many times, so it should be a materialized column or bound with ``let``.
    """
    first_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))

    def build_ngram(first_word: Column, i: Column) -> Column:
        return F.concat_ws(
            " ", first_word, *(words[i + offset] for offset in range(1, width))
        )

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1).window
            next_ngram = F.get(sorted_ngrams, i + 1).window
            return entry.window.eqNullSafe(prev_ngram) | entry.window.eqNullSafe(
                next_ngram
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).place)

    def count_covered_words(positions: Column) -> Column:
        def count_new_words(position: Column, i: Column) -> Column:
            return F.least(position - F.get(positions, i - 1), F.lit(width))

        return total(F.transform(positions, count_new_words)).cast("int")

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("place"))
        )
        n_covered = let(
            let(F.sort_array(indexed), find_duplicate_positions), count_covered_words
        )
        return F.when(count_duplicates(ngrams) > 0, n_covered).otherwise(0)

    return let(F.transform(first_words, build_ngram), count_from_ngrams)
