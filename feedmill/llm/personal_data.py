"""Detect and mask personal data (PII) with a conditional random field (CRF) over word shapes.

Each line is a sequence of tokens. A token's features are its shape (``Aaaa``, ``999-9999``), its
length, its punctuation and whether it is one of a few cue words, never its literal text. This lets
the model learn formats and contexts from a small training set without memorising anyone's data.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.batches import (
    add_arrow_columns,
    lengths_to_offsets,
    to_python_list,
    to_valid_utf8,
    temp_column_name,
)
from feedmill.llm.crf import LinearChainCrf, PackedSequences, fit_crf
from feedmill.llm.personal_patterns import Span, find_pattern_spans
from feedmill.llm.words import WORD, TokenizedTexts, brief

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 2 << 20

# Context words that often appear next to PII, grouped by category.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle sr sra",
    "greeting": "dear sincerely regards",
    "name": "name",
    "phone": "call tel phone mobile fax telefon",
    "number": "number",
    "document": "passport ssn iban account",
    "secret": "password passwd token secret key api_key apikey",
    "street": "street avenue road lane boulevard",
    "birth": "born birth dob",
    "link": "is on",
    "spelled_out": "at dot",
}
_CUE_NAMES = [None, *CUES]
_CUE_INDEX = {
    word: cue_id
    for cue_id, words in enumerate(CUES.values(), 1)
    for word in words.split()
}
_OPENERS, _CLOSERS = "\"'([<", "\"')]>.,;:!?#$%&*"
_SIZE_CLASSES = (1, 2, 3, 4, 6, 8, 11, 13, 19, 31)
_KEY_VALUE_PREFIX = re.compile(r"[Aa_]+=(?=.)")

# BIO encoding: 0 is outside any span. For kind k, 2k + 1 is begin and 2k + 2 is inside.
_OUTSIDE_LABEL = 0


class Tagger(NamedTuple):
    kinds: list[str]
    model: LinearChainCrf

    def find(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return the predicted spans, keyed by text index."""
        lines = _Lines(texts)
        labels = (
            self.model.decode(lines.chains()) if len(lines.words.codes) else np.zeros(0)
        )
        spans_by_text = defaultdict(list)
        for line_idx, tagged_indices in groupby(
            np.flatnonzero(labels), lines.words.text_no.__getitem__
        ):
            line, token_offsets = lines.word_places(line_idx)
            spans: list[Span] = []
            for token_idx in tagged_indices:
                position = token_idx - lines.words.bounds[line_idx]
                kind_idx, is_inside = divmod(labels[token_idx] - 1, 2)
                start, end = token_offsets[position]
                if (
                    is_inside
                    and position
                    and (labels[token_idx - 1] - 1) // 2 == kind_idx
                ):
                    start = spans.pop().start
                spans.append(Span(self.kinds[kind_idx], start, end))
            offset = int(lines.offsets[line_idx])
            spans_by_text[int(lines.text_no[line_idx])] += [
                _trim_span(span, line, offset) for span in spans
            ]
        return spans_by_text


def fit_tagger(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    penalty: float = 0.3,
    max_steps: int = 60,
) -> Tagger:
    """Train on rows of ``text`` and ``spans``, each span with a ``kind``, ``start`` and ``end``.

    Whole texts are sampled by hash, up to ``max_examples`` texts and ``max_example_bytes`` in
    total. Texts are deduplicated and null spans are ignored. Training data with no spans produces
    a tagger that predicts none.
    """
    hashed_df = labelled_df.select(
        F.xxhash64(to_valid_utf8()).alias("key"), to_valid_utf8().alias("text"), "spans"
    )
    sizes_df = hashed_df.select("key", F.octet_length("text").alias("size")).distinct()
    candidates = (
        sizes_df.filter(F.col("size") <= max_example_bytes)
        .orderBy("key")
        .take(max_examples)
    )
    sample_size = bisect_left(
        list(accumulate(row.size for row in candidates)), max_example_bytes + 1
    )
    is_sampled = (
        F.col("key") <= candidates[sample_size - 1].key if sample_size else F.lit(False)
    )
    sample_df = hashed_df.filter(
        is_sampled & (F.octet_length("text") <= max_example_bytes)
    )
    examples = sorted(sample_df.groupBy("text").agg(F.max("spans")).collect())

    spans_by_text = [
        [
            Span(span.kind, span.start, span.end)
            for span in spans or []
            if span and None not in span
        ]
        for _, spans in examples
    ]
    kinds = sorted({span.kind for spans in spans_by_text for span in spans})
    # Add a dummy token with no spans so the training set is never empty.
    lines = _Lines(pa.array([*(text for text, _ in examples), "word"], pa.string()))
    labels = _spans_to_labels(lines, [*spans_by_text, []], kinds)
    model = fit_crf(lines.chains(), labels, 2 * len(kinds) + 1, penalty, max_steps)
    return Tagger(kinds, model)


def find_personal_data(documents_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with the PII found in each full text, sorted by start offset.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. All regex spans are
    included and flagged ``by_pattern``; tagger spans are added if they overlap no regex span. Null
    or empty texts have no spans. All rows are kept, and an existing ``spans`` column is replaced.
    """
    return add_arrow_columns(
        documents_df,
        to_valid_utf8(),
        lambda texts: [_detect_spans(texts, tagger)],
        f"spans {SPANS_TYPE}",
    )


def mask_personal_data(documents_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``, and add ``n_masked``.

    Overlapping spans are merged into one mask using the first span's kind. Null texts and texts
    without PII are unchanged, as are all other columns except an existing ``n_masked``.
    """

    def mask_batch(texts: pa.Array) -> tuple[list[str | None], list[int]]:
        spans_by_text = _detect_spans(texts, tagger)
        masked_texts = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_by_text)
        ]
        return masked_texts, list(map(len, spans_by_text))

    temp_col = temp_column_name()
    masked_df = add_arrow_columns(
        documents_df, to_valid_utf8(), mask_batch, f"{temp_col} string, n_masked long"
    )
    return masked_df.withColumn("text", F.coalesce(temp_col, "text")).drop(temp_col)


def _detect_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple]]:
    predictions, merged = tagger.find(texts), []
    for text_idx, text in enumerate(to_python_list(texts)):
        pattern_spans = find_pattern_spans(text)
        starts = [span.start for span in pattern_spans]
        max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
        tagger_spans = [
            span
            for span in predictions[text_idx]
            if max_ends[bisect_left(starts, span.end)] <= span.start
        ]
        spans = [
            *((*span, True) for span in pattern_spans),
            *((*span, False) for span in tagger_spans),
        ]
        merged.append(sorted(spans, key=lambda span: span[1]))
    return merged


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _trim_span(span: Span, line: str, offset: int) -> Span:
    """Strip surrounding quotes and punctuation, and make the offsets relative to the full text."""
    span_text = line[span.start : span.end]
    trimmed = span_text.rstrip(_CLOSERS).lstrip("\"'") or span_text
    start = offset + span.start + span_text.index(trimmed)
    return Span(span.kind, start, start + len(trimmed))


def _spans_to_labels(
    lines: _Lines, spans_by_text: list[list[Span]], kinds: list[str]
) -> np.ndarray:
    labels = np.full(len(lines.words.codes), _OUTSIDE_LABEL)
    for line_idx, text_idx in enumerate(lines.text_no):
        token_offsets = (
            np.reshape(lines.word_places(line_idx)[1], (-1, 2))
            + lines.offsets[line_idx]
        )
        for kind, start, end in spans_by_text[text_idx]:
            overlapping = np.flatnonzero(
                (token_offsets[:, 0] < end) & (token_offsets[:, 1] > start)
            )
            token_indices = lines.words.bounds[line_idx] + overlapping
            labels[token_indices] = 2 * kinds.index(kind) + 2
            labels[token_indices[:1]] -= 1
    return labels


class _Lines:
    """A batch of texts split into lines, with each line's source text index and offset."""

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, "\n")
        self._lines = lines_by_text.flatten()
        self.words = TokenizedTexts(self._lines)
        self.text_no = pc.list_parent_indices(lines_by_text).to_numpy()
        starts = lengths_to_offsets(pc.utf8_length(self._lines).to_numpy() + 1)[:-1]
        self.offsets = starts - starts[np.searchsorted(self.text_no, self.text_no)]

    def word_places(self, line_idx: int) -> tuple[str, list[tuple[int, int]]]:
        line = self._lines[line_idx].as_py()
        return line, [word.span() for word in WORD.finditer(line)]

    def chains(self) -> PackedSequences:
        """Build the CRF input, extracting features only once per distinct (shape, cue) pair."""
        shapes, shape_ids = self.words.shapes()
        names = pc.list_element(
            pc.split_pattern(self.words.vocabulary, "=", max_splits=1), 0
        )
        normalized = pc.ascii_lower(pc.ascii_trim(names, _OPENERS + _CLOSERS))
        cue_word_indices = (
            pc.index_in(normalized, pa.array(list(_CUE_INDEX), normalized.type))
            .fill_null(-1)
            .to_numpy()
        )
        cue_ids = np.array([*_CUE_INDEX.values(), 0])[cue_word_indices]
        pairs, type_ids = np.unique(
            shape_ids * len(_CUE_NAMES) + cue_ids, return_inverse=True
        )
        features = [
            _token_features(shapes[shape_id], _CUE_NAMES[cue_id])
            for shape_id, cue_id in zip(*np.divmod(pairs, len(_CUE_NAMES)))
        ]
        return PackedSequences(features, type_ids[self.words.codes], self.words.counts)


def _token_features(shape: str, cue: str | None) -> list[str]:
    right_trimmed = shape.rstrip(_CLOSERS)
    trimmed = right_trimmed.lstrip(_OPENERS)
    key_prefix = _KEY_VALUE_PREFIX.match(trimmed)
    value = trimmed[key_prefix.end() :] if key_prefix else trimmed
    short_shape = brief(value)
    n_digits = value.count("9")
    if value.isalnum() and len(short_shape) > 3:
        short_shape = "scrambled " + "".join(sorted(set(short_shape)))
    size_bucket = bisect_left(_SIZE_CLASSES, len(value))
    trailing_punct = shape.removeprefix(right_trimmed)[:1]
    features = [
        "word",
        f"form {short_shape}",
        f"form {short_shape}, size {size_bucket}",
        f"ends {trailing_punct}",
    ]
    features += [f"holds {char}" for char in set(trimmed) if not char.isalnum()]
    if n_digits:
        features.append(f"digits {min(n_digits, 20)}")
        features.append(f"digit class {bisect_left(_SIZE_CLASSES, n_digits)}")
    if n_digits and "a" not in value.lower():
        features.append(f"shape {value}")
    if trimmed != right_trimmed:
        features.append(f"opens {right_trimmed[0]}")
    if cue:
        features.append(f"sets {cue}" if key_prefix else f"cue {cue}")
    return features
