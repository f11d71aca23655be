"""Quality filters that compare a document's character and common-word distributions with language profiles.

One pass over the corpus fits the profiles; a second evaluates each document within its partition, so document
text is never shuffled.
"""

import unicodedata
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.llm import batches
from signalbox.llm.columns import sanitize_text, with_struct_fields
from signalbox.workspace import materialize_to_parquet

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Character classes in match order: explicit character sets, then Unicode categories, then a catch-all.
_EXPLICIT_CHAR_CLASSES = (" \t\n\v\f\r", "#*$%&|<>", "!?")
_UNICODE_CATEGORY_CLASSES = (("Lu", "Lt"), ("L", "M"), ("N",), ("P",))
_SPACE, _SYMBOL = 0, 1
_N_CLASSES = len(_EXPLICIT_CHAR_CLASSES) + len(_UNICODE_CATEGORY_CLASSES) + 1


@dataclass(frozen=True)
class LanguageProfile:
    """Reference character-class and common-word distributions for one language."""

    language: str | None
    class_shares: tuple[float, ...]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class DistanceThreshold:
    """A length-adjusted limit on the distance between a histogram and its reference distribution.

    A few outliers add roughly a constant divided by the length to the squared distance, so short texts get a
    larger tolerance.
    """

    distance: float
    allowance: float
    min_length: int

    def exceeded(self, distance_col: str, length_col: str) -> Column:
        exceeds_allowance = (F.col(distance_col) ** 2 - self.distance**2) * F.col(
            length_col
        ) > self.allowance
        return F.coalesce(
            (F.col(length_col) >= self.min_length) & exceeds_allowance, F.lit(False)
        )


CHAR_DISTANCE_THRESHOLD = DistanceThreshold(distance=0.15, allowance=30, min_length=100)
WORD_DISTANCE_THRESHOLD = DistanceThreshold(distance=0.25, allowance=4, min_length=50)


def fit_language_profiles(
    documents: DataFrame,
    n_common_words: int = 16,
    min_words: int = 1000,
    min_share: float = 1e-4,
) -> list[LanguageProfile]:
    """Fit a profile of character-class and common-word frequencies for each ``lang``.

    Only documents that pass the base rules and have at most one symbol per ten words are counted. A language
    (including null) gets a profile if it has at least ``min_words`` words and ``min_share`` of all words, so there
    are at most 1 / ``min_share`` profiles regardless of corpus size.
    """
    texts = documents.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = batches.map_slices(
        texts,
        _count_profile_features,
        "lang string, char_class long, word string, n long",
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy("lang", "char_class", "word").agg(F.sum("n").alias("n"))
    )
    word_counts = counts.filter(F.col("word").isNotNull())
    min_total = max(
        min_words, min_share * (word_counts.agg(F.sum("n")).first()[0] or 0)
    )
    totals = dict(
        word_counts.groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_total)
        .collect()
    )

    is_listed_lang = F.col("lang").isin([lang for lang in totals if lang is not None])
    is_eligible = F.when(F.col("lang").isNull(), None in totals).otherwise(
        is_listed_lang
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a language's full vocabulary.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top_words = (
        word_counts.filter(is_eligible)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= n_common_words)
        .drop("rank")
    )
    class_counts = {lang: np.zeros(_N_CLASSES) for lang in totals}
    word_shares = {lang: {} for lang in totals}
    for lang, char_class, word, n in (
        counts.filter(is_eligible & F.col("word").isNull()).union(top_words).collect()
    ):
        if word is None:
            class_counts[lang][char_class] = n
        else:
            word_shares[lang][word] = n / totals[lang]
    return [
        LanguageProfile(
            lang,
            tuple(class_counts[lang] / class_counts[lang].sum()),
            dict(sorted(word_shares[lang].items())),
        )
        for lang in sorted(totals, key=repr)
    ]


def evaluate_quality(
    documents: DataFrame,
    references: list[LanguageProfile] | None = None,
    char_threshold: DistanceThreshold = CHAR_DISTANCE_THRESHOLD,
    word_threshold: DistanceThreshold = WORD_DISTANCE_THRESHOLD,
) -> DataFrame:
    """Add quality metrics for each row's ``text`` and a ``kept`` flag marking the rows that pass.

    A text fails the base rules if it has fewer than ten words, or if over 20% of its words are in repeated 5-grams.
    ``char_distance`` and ``word_distance`` are Jensen-Shannon distances (0 to 1) to the nearest profile,
    ``nearest_lang``, so a wrong or null ``lang`` does not affect them. Either distance can reject a text that meets
    its threshold's minimum length. The word check is skipped for a non-null ``lang`` with no profile, and both
    distances are null if there are no profiles. Profiles are fitted on ``documents`` unless ``references`` is given.
    Rows are evaluated independently, so duplicates are preserved. Null and empty texts fail the base rules.
    """
    references = fit_language_profiles(documents) if references is None else references
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
        "nearest_lang string, char_distance double, word_distance double"
    )
    metrics_df = with_struct_fields(
        documents,
        batches.text_udf(partial(_compute_quality_metrics, references), schema)(
            sanitize_text()
        ),
    )
    profiled_langs = [
        reference.language for reference in references if reference.language is not None
    ]
    has_reference = F.col("lang").isNull() | F.col("lang").isin(profiled_langs)
    is_char_outlier = char_threshold.exceeded("char_distance", "word_chars")
    is_word_outlier = has_reference & word_threshold.exceeded(
        "word_distance", "n_words"
    )
    return metrics_df.withColumn(
        "kept", ~(F.col("base_failed") | is_char_outlier | is_word_outlier)
    )


def drop_low_quality(documents: DataFrame) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with no columns added or changed."""
    return (
        evaluate_quality(documents.select("lang", "text", F.struct("*").alias("row")))
        .filter("kept")
        .select("row.*")
    )


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of ``counts`` to the ``expected`` distribution."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mixture = (observed + expected) / 2

    def kl_divergence(probs: np.ndarray) -> np.ndarray:
        return (
            probs
            * np.log2(
                np.divide(probs, mixture, out=np.ones_like(mixture), where=probs > 0)
            )
        ).sum(axis=1)

    return np.sqrt(
        np.clip((kl_divergence(observed) + kl_divergence(expected)) / 2, 0, 1)
    )


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    matches = [char in members for members in _EXPLICIT_CHAR_CLASSES] + [
        category.startswith(c) for c in _UNICODE_CATEGORY_CLASSES
    ]
    return [*matches, True].index(True)


def _build_histograms(
    rows: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(rows * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def _build_char_class_histograms(texts: pa.Array) -> np.ndarray:
    """Count each text's characters by class, decoding only non-ASCII characters.

    Each character is counted at its leading byte; continuation bytes go to an extra class that is dropped.
    """
    data, offsets = batches.get_bytes_and_offsets(texts)
    code_points = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), np.int32
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_by_code_point = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint8)
    class_by_code_point[distinct_code_points] = [
        _classify_char(chr(code_point)) for code_point in distinct_code_points
    ]
    class_by_byte = bytes(
        _classify_char(chr(byte)) if byte < 0x80 else _N_CLASSES for byte in range(256)
    )
    class_ids = np.frombuffer(bytearray(data).translate(class_by_byte), np.uint8)
    class_ids[data >= 0xC0] = class_by_code_point[code_points]
    counts = [
        np.bincount(class_ids[start:stop], minlength=_N_CLASSES + 1)
        for start, stop in pairwise(offsets.tolist())
    ]
    return np.array(counts, np.int64).reshape(-1, _N_CLASSES + 1)[:, :_N_CLASSES]


def _count_repeated_words(words: batches.TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in that text."""
    # Hash each word with its row index so that n-grams from different texts do not match.
    ngram_hashes = batches.hash_windows(
        batches.mix64((words.rows + 1) << 32 | words.ids), REPEAT_WINDOW
    )
    starts = np.flatnonzero(
        np.arange(len(ngram_hashes)) + REPEAT_WINDOW
        <= np.cumsum(words.counts)[words.rows]
    )
    sorted_hashes = np.sort(ngram_hashes[starts])
    is_repeated = pc.is_in(
        ngram_hashes[starts],
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    is_covered = np.zeros(len(ngram_hashes), bool)
    is_covered[
        starts[is_repeated.to_numpy(zero_copy_only=False), None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(words.rows[is_covered], minlength=len(words.counts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _fails_base_rules(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _count_profile_features(batch: pa.RecordBatch) -> pa.Table:
    words = batches.split_words(batch["text"])
    class_histograms = _build_char_class_histograms(batch["text"])
    is_clean = ~_fails_base_rules(words.counts, _count_repeated_words(words)) & (
        10 * class_histograms[:, _SYMBOL] <= words.counts
    )
    batch = batch.filter(is_clean)
    class_histograms = class_histograms[is_clean]
    languages = batch["lang"].dictionary_encode(null_encoding="encode")
    row_lang_ids = languages.indices.to_numpy().astype(np.int64)

    def build_table(
        lang_ids: np.ndarray, n: np.ndarray, char_class=None, word=None
    ) -> pa.Table:
        char_class = pa.nulls(len(n), pa.int64()) if char_class is None else char_class
        word = pa.nulls(len(n), pa.string()) if word is None else word
        return pa.table(
            {
                "lang": languages.dictionary.take(lang_ids),
                "char_class": char_class,
                "word": word,
                "n": n,
            }
        )

    class_counts = np.zeros((len(languages.dictionary), _N_CLASSES), np.int64)
    np.add.at(class_counts, row_lang_ids, class_histograms)
    nonzero_indices = np.nonzero(class_counts)
    terms = batches.split_normalized_terms(batch["text"])
    keys, term_counts = np.unique(
        row_lang_ids[terms.rows] << 32 | terms.ids, return_counts=True
    )
    class_table = build_table(
        nonzero_indices[0], class_counts[nonzero_indices], char_class=nonzero_indices[1]
    )
    return pa.concat_tables(
        [
            class_table,
            build_table(
                keys >> 32, term_counts, word=terms.vocabulary.take(keys & 0xFFFFFFFF)
            ),
        ]
    )


def _find_nearest_language(
    references: list[LanguageProfile], texts: pa.Array, class_histograms: np.ndarray
) -> dict[str, pa.Array]:
    terms = batches.split_normalized_terms(texts)
    index_by_word = {
        word: index
        for index, word in enumerate(
            sorted({w for r in references for w in r.word_shares})
        )
    }
    word_indices = batches.lookup_word_indices(
        terms, pa.array(list(index_by_word), pa.string()), len(index_by_word)
    )
    word_counts = _build_histograms(
        terms.rows, word_indices, len(texts), len(index_by_word) + 1
    )
    best_distances = np.full((2, len(texts)), np.inf)
    languages = np.full(len(texts), None)
    for reference in references:
        common_counts = word_counts[
            :, [index_by_word[word] for word in reference.word_shares]
        ]
        shares = np.array(
            [
                *reference.word_shares.values(),
                max(0, 1 - sum(reference.word_shares.values())),
            ]
        )
        word_distances = jensen_shannon_distance(
            np.column_stack([common_counts, terms.counts - common_counts.sum(axis=1)]),
            shares,
        )
        distances = np.stack(
            [
                jensen_shannon_distance(
                    class_histograms, np.array(reference.class_shares)
                ),
                word_distances,
            ]
        )
        is_closer = (
            distances.sum(axis=0) < best_distances.sum(axis=0)
        ) & class_histograms.any(axis=1)
        best_distances[:, is_closer], languages[is_closer] = (
            distances[:, is_closer],
            reference.language,
        )
    char_distances, word_distances = (
        pa.array(distance, mask=np.isinf(distance)) for distance in best_distances
    )
    return {
        "nearest_lang": pa.array(languages, pa.string()),
        "char_distance": char_distances,
        "word_distance": word_distances,
    }


def _compute_quality_metrics(
    references: list[LanguageProfile], texts: pa.Array
) -> pa.StructArray:
    words = batches.split_words(texts)
    class_histograms = _build_char_class_histograms(texts)
    n_repeat_words = _count_repeated_words(words)
    return batches.struct_array(
        n_words=words.counts,
        word_chars=class_histograms.sum(axis=1) - class_histograms[:, _SPACE],
        n_symbols=class_histograms[:, _SYMBOL],
        n_dup_lines=[
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        n_repeat_words=n_repeat_words,
        base_failed=_fails_base_rules(words.counts, n_repeat_words),
        **_find_nearest_language(references, texts, class_histograms),
    )
