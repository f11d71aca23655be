"""Detect licences using a positional inverted index of each template's rarest words (its anchors).

The first pass over the corpus computes the IDF of every template word. The second looks up each document's anchor
words and verifies a template's key phrases wherever all of its postings agree on a start position.
The index size depends only on the templates, and no text is shuffled.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm import batches
from signalbox.llm.columns import sanitize_text, with_struct_fields
from signalbox.llm.licence_templates import TEMPLATES

_MATCH_TYPE = pa.struct(
    {
        "start_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class _Template:
    label: str
    words: list[int]
    key_phrases: list[range]

    @property
    def slack(self) -> int:
        """Maximum distance, in words, of a key phrase from its expected position relative to the first phrase."""
        return 2 + len(self.words) // 4

    def starts(self, word_ids: np.ndarray, low: int, high: int) -> Iterator[int]:
        """Yield the template start positions from ``low`` to ``high``, inclusive, where all key phrases match."""

        def matches_phrase(phrase: range, start: int) -> bool:
            window = word_ids[
                max(start + phrase.start, 0) : max(start + phrase.stop, 0)
            ]
            return window.tolist() == self.words[phrase.start : phrase.stop]

        first_phrase, *other_phrases = self.key_phrases
        for start in range(low, high + 1):
            nearby_starts = range(start - self.slack, start + self.slack + 1)
            if matches_phrase(first_phrase, start) and all(
                any(matches_phrase(phrase, position) for position in nearby_starts)
                for phrase in other_phrases
            ):
                yield start


class LicenceIndex:
    """Inverted index from the ``num_anchors`` rarest key-phrase words of each template to their offsets in it.

    Every match contains all key phrases, and therefore all anchors, so looking up only anchors misses no matches.
    """

    def __init__(
        self,
        vocabulary: pa.Array,
        templates: list[_Template],
        idf: list[float],
        num_anchors: int,
    ):
        self._vocabulary = vocabulary
        self._templates = templates
        self._idf = idf
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._anchors = []
        for template_id, template in enumerate(templates):
            offsets = [offset for phrase in template.key_phrases for offset in phrase]
            self._anchors.append(
                set(
                    sorted(offsets, key=lambda offset: -idf[template.words[offset]])[
                        :num_anchors
                    ]
                )
            )
            for offset in self._anchors[-1]:
                self._postings.setdefault(template.words[offset], []).append(
                    (template_id, offset)
                )

    def search(self, texts: pa.Array) -> pa.StructArray:
        terms = batches.split_terms(texts)
        word_ids = batches.lookup_word_indices(terms, self._vocabulary, -1)
        is_anchor = np.isin(word_ids, list(self._postings))
        end_offsets = np.cumsum(terms.counts)
        matches: list[list[tuple]] = [[] for _ in texts]
        for row in np.unique(terms.rows[is_anchor]):
            doc_slice = slice(end_offsets[row] - terms.counts[row], end_offsets[row])
            matches[row] = sorted(
                self._matches(word_ids[doc_slice], np.flatnonzero(is_anchor[doc_slice]))
            )
        return batches.struct_array(
            n_words=terms.counts, licences=pa.array(matches, pa.list_(_MATCH_TYPE))
        )

    def _matches(
        self, word_ids: np.ndarray, anchor_positions: np.ndarray
    ) -> Iterator[tuple]:
        hits_by_template: dict[int, list[tuple[int, int]]] = {}
        for position, word_id in zip(
            anchor_positions.tolist(), word_ids[anchor_positions].tolist()
        ):
            for template_id, offset in self._postings[word_id]:
                hits_by_template.setdefault(template_id, []).append(
                    (position - offset, offset)
                )
        for template_id, hits in hits_by_template.items():
            template = self._templates[template_id]
            for low, high in _find_candidate_ranges(
                sorted(hits), self._anchors[template_id], template.slack
            ):
                for start in template.starts(word_ids, low, high):
                    score = self._score(template, word_ids, start)
                    yield start + template.key_phrases[
                        0
                    ].start, template_id, template.label, score

    def _score(self, template: _Template, word_ids: np.ndarray, start: int) -> float:
        window = word_ids[
            max(start - template.slack, 0) : start
            + len(template.words)
            + template.slack
        ]
        missing = Counter(template.words) - Counter(window.tolist())
        return 1 - sum(self._idf[word_id] for word_id in missing.elements()) / sum(
            self._idf[word_id] for word_id in template.words
        )


def build_index(
    documents_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    num_anchors: int = 2,
) -> LicenceIndex:
    """Index ``templates`` using the inverse document frequency (IDF) of their words in ``documents_df``."""
    word_to_id: dict[str, int] = {}
    parsed_templates = [
        _parse_template(label, template_text, word_to_id)
        for label, template_text in templates
    ]
    vocabulary = pa.array(list(word_to_id), pa.string())
    texts_df = documents_df.select(sanitize_text().alias("text"))
    counts_df = batches.map_slices(
        texts_df,
        partial(_count_document_frequencies, vocabulary),
        "word long, documents long",
    )
    doc_frequencies = dict(counts_df.groupBy("word").agg(F.sum("documents")).collect())
    num_docs = doc_frequencies.get(len(word_to_id), 0)
    idf = [
        1 + math.log((1 + num_docs) / (1 + doc_frequencies.get(word_id, 0)))
        for word_id in word_to_id.values()
    ]
    return LicenceIndex(vocabulary, parsed_templates, idf, num_anchors)


def detect_licences(
    documents_df: DataFrame, index: LicenceIndex | None = None
) -> DataFrame:
    """Add ``n_words`` and ``licences``, an array of all template matches in ``text``, ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case. Each match has
    the ``template`` ID and ``label``, the zero-based ``start_word`` of its first key phrase, and a ``score``: the
    IDF-weighted fraction of template words found at that location. Matches may overlap. Rows are scanned
    independently, and null or empty text has no words and no matches.
    """
    schema = "n_words long, licences array<struct<start_word: long, template: int, label: string, score: double>>"
    return with_struct_fields(
        documents_df,
        batches.text_udf((index or build_index(documents_df)).search, schema)(
            sanitize_text()
        ),
    )


def _parse_template(
    label: str, template_text: str, word_to_id: dict[str, int]
) -> _Template:
    segments = batches.split_terms(
        pa.array(
            re.split(
                r"[\[\]]",
                template_text if "[" in template_text else f"[{template_text}]",
            )
        )
    )
    word_ids = [
        word_to_id.setdefault(word, len(word_to_id))
        for word in segments.vocabulary.take(segments.ids).to_pylist()
    ]
    end_offsets = np.cumsum(segments.counts).tolist()
    key_phrases = [
        range(start, stop) for start, stop in zip(end_offsets[::2], end_offsets[1::2])
    ]
    if not all(key_phrases):
        raise ValueError(f"a key phrase of the template for {label} has no words")
    return _Template(label, word_ids, key_phrases)


def _count_document_frequencies(
    vocabulary: pa.Array, batch: pa.RecordBatch
) -> pa.Table:
    """Count the documents containing each word. An extra final row holds the batch's total document count."""
    terms = batches.split_terms(batch["text"])
    word_ids = batches.lookup_word_indices(terms, vocabulary, -1)
    doc_word_pairs, _ = np.unique(
        (terms.rows << 32 | word_ids)[word_ids >= 0], return_counts=True
    )
    counts = np.append(
        np.bincount(doc_word_pairs & 0xFFFFFFFF, minlength=len(vocabulary)), len(batch)
    )
    return pa.table({"word": np.arange(len(counts)), "documents": counts})


def _find_candidate_ranges(
    hits: list[tuple[int, int]], anchor_offsets: set[int], slack: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of start positions with a hit for every anchor, allowing each to be off by ``slack`` words."""
    group_start = 0
    for group_end in range(1, len(hits) + 1):
        if (
            group_end == len(hits)
            or hits[group_end][0] - hits[group_end - 1][0] > 2 * slack
        ):
            if {offset for _, offset in hits[group_start:group_end]} == anchor_offsets:
                yield hits[group_start][0] - slack, hits[group_end - 1][0] + slack
            group_start = group_end
