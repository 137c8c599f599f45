"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters use the same size and hash
functions and are interleaved with one bit per language in each slot, so two probes find every
language that contains an n-gram. A text is assigned the language with the most hits after
correcting for expected false positives, so a more saturated filter cannot win by chance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crisol.llm.columns import valid_utf8_text
from crisol.llm.counting import count_keys
from crisol.llm.packed import Texts, all_unicode_characters, window_hashes
from crisol.llm.tasks import Columns, annotate
from crisol.sources.workspace import checkpoint

UNDETERMINED = "und"

GRAM_SIZES = (2, 4)

# A filter has 2**22 slots. Each probe derives its slot from a different bit range of the hash.
SLOT_BITS = 22
PROBE_SHIFTS = (42, 20)

# During counting, the low bits of each n-gram hash store the language index. This limit also caps
# the total size of the filters, at half a MiB per language.
MAX_LANGUAGES = 512

BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: language ``i`` uses bit ``i % 8`` of ``slices[i // 8]``."""

    languages: Sequence[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: pa.Array) -> Columns:
        texts = Texts.of(text)
        grams, text_idx = _hash_ngrams(texts)
        n_grams = np.bincount(text_idx, minlength=len(texts))
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        fp_rates = self.false_positive_rates
        hit_rates = (
            self._hits(grams, text_idx, len(texts)) / np.maximum(n_grams, 1)[:, None]
        )
        scores = np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)
        best_idx = np.where(n_grams > 0, scores.argmax(1), len(self.languages))
        return pa.array([*self.languages, UNDETERMINED]).take(best_idx), scores.max(1)

    def _hits(
        self, grams: np.ndarray, text_idx: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Count the Bloom filter hits for each text and language."""
        probes, counts = _bloom_bit_indices(grams), []
        for filter_slice in self.slices:
            masks = np.bitwise_and.reduce(
                [filter_slice.take(slots) for slots in probes]
            )
            mask_counts = np.bincount(text_idx * 256 + masks, minlength=n_texts * 256)
            counts.append(mask_counts.reshape(n_texts, 256) @ BYTE_TO_BITS)
        return np.hstack(counts)[:, : len(self.languages)]


def train_language_filters(
    docs: DataFrame, min_share: float = 2e-6, min_ratio: float = 0.25
) -> LanguageFilters:
    """Build the filters from every n-gram of every ``text`` whose ``lang`` is not null.

    Args:
        docs: Labelled training texts. Duplicate rows are counted each time.
        min_share: Minimum relative frequency of an n-gram within a language to enter its filter.
            This caps each filter at ``1 / min_share`` n-grams, regardless of corpus size.
        min_ratio: Minimum ratio of that frequency to the n-gram's highest relative frequency in
            any language. This limits noise from quotations, boilerplate and mislabelled texts.
    """
    labelled = docs.select(
        valid_utf8_text().alias("text"), F.col("lang").cast("string")
    )
    labelled = labelled.dropna(subset="lang")
    lang_rows = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    languages = sorted(row.lang for row in lang_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages can be learned")

    slices = np.zeros((-(-len(languages) // 8), 2**SLOT_BITS), np.uint8)
    fill_ratios = np.zeros(len(languages))
    if languages:
        lang_idx = F.array_position(F.lit(languages), F.col("lang")) - 1
        typical_grams = _select_typical_ngrams(
            labelled.withColumn("lang", lang_idx), min_share, min_ratio
        )
        filters = typical_grams.groupBy("lang").applyInArrow(
            _build_bloom_filter, "lang long, bits binary"
        )
        for lang, packed_bits in filters.collect():
            bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
            slices[lang // 8] |= bits << lang % 8
            fill_ratios[lang] = bits.mean()
    return LanguageFilters(languages, slices, fill_ratios ** len(PROBE_SHIFTS))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the n-gram hit rate corrected for false positives.

    Only the ``text`` column is used. Ties go to the language that sorts first. A text with no
    letters is ``und`` with score 0, as is every text if the filters contain no languages.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    schema = "lang_pred string, score double"
    return annotate(
        docs,
        lambda text: broadcast_filters.value.identify(text),
        schema,
        valid_utf8_text(),
    )


def _select_typical_ngrams(
    labelled: DataFrame, min_share: float, min_ratio: float
) -> DataFrame:
    def build_ngram_keys(batch: pa.RecordBatch) -> np.ndarray:
        grams, text_idx = _hash_ngrams(Texts.of(batch["text"]))
        languages = batch["lang"].to_numpy().astype(np.uint64)
        return grams & ~np.uint64(MAX_LANGUAGES - 1) | languages[text_idx]

    counts = checkpoint(
        count_keys(labelled, build_ngram_keys).selectExpr(
            f"key & {MAX_LANGUAGES - 1} AS lang", f"key & {-MAX_LANGUAGES} AS gram", "n"
        )
    )
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    share = F.col("n") / F.col("total")
    return (
        counts.join(totals, "lang")
        .filter(share >= min_share)
        .withColumn("ratio", share / F.max(share).over(Window.partitionBy("gram")))
        .filter(F.col("ratio") >= min_ratio)
        .select("lang", "gram")
    )


def _build_bloom_filter(grams: pa.Table) -> pa.Table:
    bits = np.zeros(2**SLOT_BITS, bool)
    for slots in _bloom_bit_indices(grams["gram"].to_numpy().view(np.uint64)):
        bits[slots] = True
    return pa.table({"lang": grams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})


def _bloom_bit_indices(grams: np.ndarray) -> list[np.ndarray]:
    return [
        grams.view(np.int64) >> shift & (2**SLOT_BITS - 1) for shift in PROBE_SHIFTS
    ]


def _hash_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each n-gram that contains a letter.

    Non-letter characters and text boundaries are all treated as zero padding.
    """
    code_points, byte_offsets = texts.code_points()
    bounds = np.searchsorted(byte_offsets, texts.bounds)
    pad_width = max(GRAM_SIZES) - 1
    letters = np.insert(
        _lowercase_letter_table().take(code_points), np.repeat(bounds, pad_width), 0
    )
    text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds) + pad_width)
    hashes = np.concatenate(
        [window_hashes(letters, size)[: len(text_idx)] for size in GRAM_SIZES]
    )
    has_letter = hashes != 0
    return hashes[has_letter], np.tile(text_idx, len(GRAM_SIZES))[has_letter]


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = all_unicode_characters()
    lowercase, _ = Texts.of(pc.utf8_lower(characters)).code_points()
    return lowercase * np.asarray(pc.utf8_is_alpha(characters))
