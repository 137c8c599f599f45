"""Product name tokenization and stemming for matching across sources and spellings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ERP abbreviates words to this many letters.
STEM_LENGTH = 3


def tokenize_name(name: Column) -> Column:
    """Split a name into uppercase words with Spanish diacritics removed."""
    without_marks = F.regexp_replace(F.upper(F.lower(name)), r"\p{M}", "")
    normalized = F.translate(without_marks, "ÁÉÍÓÚÜÑ", "AEIOUUN")
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def stem_words(words: Column) -> Column:
    """Truncate each word to the ERP's abbreviation length."""
    return F.transform(words, lambda word: F.left(word, F.lit(STEM_LENGTH)))
