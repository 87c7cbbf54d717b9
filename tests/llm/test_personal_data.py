"""PII detection and masking tests. All names, addresses, numbers and credentials are synthetic."""

import re
import time
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.frames import create_local_df
from feedmill.llm import jobs
from feedmill.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from feedmill.llm.personal_examples import LABELLED_SCHEMA, generate_synthetic_examples
from feedmill.llm.personal_patterns import find_pattern_spans
from tests.llm.support import EDGE_CASE_ROWS, make_documents, read_rows
from tests.support import rows


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(spark))


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", match)))

    def passes_luhn(match: str) -> bool:
        weighted_digits = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


FRAGMENTS = [
    *"a_@.-+ (é٣\n",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    "007",
    "4111 1111",
    "0000",
    "+49 30",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_very_long_words_take_linear_time():
    start_time = time.process_time()
    assert find_pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".2.3.4") == []
    assert time.process_time() - start_time < 5


MASKING_CASES = {
    "Mail ann.b@example.org or ring (030) 555-0100.": "Mail [EMAIL] or ring [PHONE].",
    "🙂\n\nAsk Dr. Vera Quill, born on 03/04/1980": "🙂\n\nAsk Dr. [NAME], born on [BIRTH_DATE]",
    "We moved to 12 Elm Street in May": "We moved to [ADDRESS] in May",
    'set token = "0123456789abcdef0123456789abcdef01234567" first': 'set token = "[SECRET]" first',
    "paid with 4111 1111 1111 1111 from 10.0.0.1": "paid with [CARD] from [IP]",
    "on file as 078-05-1120 since then": "on file as [ID_NUMBER] since then",
    "login 10.0.0.1@example.org now": "login [EMAIL] now",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "In 1969, 3 of 12,500 applicants met at 10:30 in New York. The Road was shut on 2021-05-04.",
    "The key idea is to call the function by name. It Costs $19.99 | see https://example.org/a",
]


def test_masks_pii_and_preserves_other_content(spark, tagger):
    documents = [
        *enumerate([*MASKING_CASES, *NON_PII_TEXTS], start=100),
        *EDGE_CASE_ROWS,
    ]
    masked_df = mask_personal_data(make_documents(spark, documents), tagger)
    expected = [(doc_id, MASKING_CASES.get(text, text)) for doc_id, text in documents]
    assert rows(masked_df, "doc_id", "text") == rows(
        make_documents(spark, expected), "doc_id", "text"
    )
    assert set(rows(masked_df, "spans")) == {("theirs",)}


def test_detects_spans_with_exact_offsets_on_holdout(spark, tagger):
    holdout_df = generate_synthetic_examples(
        spark, count=1500, seed=1
    ).withColumnRenamed("spans", "truth")
    results = find_personal_data(holdout_df, tagger).collect()
    expected = {(i, *span) for i, row in enumerate(results) for span in row.truth}
    predicted = {(i, *span[:3]) for i, row in enumerate(results) for span in row.spans}
    n_pattern_spans = sum(span.by_pattern for row in results for span in row.spans)
    assert (
        len(expected & predicted)
        > 0.95 * max(len(expected), len(predicted))
        > 2 * n_pattern_spans
    )


def test_learns_new_entity_type_from_custom_training_data(spark):
    badge_span = {"kind": "badge", "start": 6, "end": 12}
    positives = [(f"badge ZX-{n} lost", [badge_span]) for n in range(100, 130)]
    negatives = [(f"room {n} shut", None) for n in range(100, 130)]
    custom_tagger = fit_tagger(
        create_local_df(spark, [*positives, *negatives, (None, None)], LABELLED_SCHEMA)
    )
    assert custom_tagger.find(pa.array(["found QQ-512 near room 512"])) == {
        0: [("badge", 6, 12)]
    }


def test_handles_empty_training_data_and_empty_input(spark, no_documents):
    untrained_tagger = fit_tagger(create_local_df(spark, [], LABELLED_SCHEMA))
    assert untrained_tagger.find(pa.array(["Dr. Vera Quill", ""])) == {}
    assert rows(find_personal_data(no_documents, untrained_tagger), "doc_id") == []


def test_job_reports_all_pattern_spans_and_does_not_flag_plain_prose(spark, data_dir):
    texts = dict(read_rows(data_dir, "documents", "doc_id", "text"))
    report = jobs.report_personal_data(spark, data_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        text = texts[row.doc_id]
        expected = [
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        ]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert set(expected) <= set(row.spans.split(","))
        for start, end in re.findall(r":(\d+):(\d+)", row.spans):
            assert re.search(r"\d|[A-Z]{20}", text[int(start) : int(end)])
