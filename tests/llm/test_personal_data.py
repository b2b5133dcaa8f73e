"""Test PII masking. All addresses, numbers and names in this module are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    read_rows,
)
from tests.rows import values
from tickerloom.llm import personal_data
from tickerloom.llm.personal_data import sanitize
from tickerloom.llm.queries import personal_data_spans


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card_number(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def detect_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_disclosing_terms(texts):
    """Yield each text's term spans that disclose over 90% of a co-occurring entity's information."""

    def entity_key(kind, value):
        return kind, (
            str(extract_digits(value)) if kind in ("card", "phone") else value.lower()
        )

    entities = [
        {
            entity_key(kind, text[start:end])
            for kind, start, end in detect_pii_spans(text)
        }
        for text in texts
    ]
    terms = [set(map(str.lower, re.findall(r"[^\W_]+", text))) for text in texts]
    doc_freq = Counter()
    for doc_entities, doc_terms in zip(entities, terms, strict=True):
        doc_freq.update(
            [
                *doc_entities,
                *doc_terms,
                *((e, t) for e in doc_entities for t in doc_terms),
            ]
        )

    def is_disclosed_by(entity, term):
        pmi = math.log(
            len(texts) * doc_freq[entity, term] / doc_freq[entity] / doc_freq[term]
        )
        return doc_freq[entity, term] >= 2 and pmi > 0.9 * math.log(
            len(texts) / doc_freq[entity]
        )

    for text, doc_entities in zip(texts, entities, strict=True):
        pii_spans = detect_pii_spans(text)
        yield [
            ("term", *word.span())
            for word in re.finditer(r"[^\W_]+", text)
            if any(is_disclosed_by(entity, word[0].lower()) for entity in doc_entities)
            and not any(
                start <= word.start() and word.end() <= end
                for _, start, end in pii_spans
            )
        ]


def test_detected_spans_match_reference_regexes(spark):
    fragments = [
        *("a@b.example", "x_y", "@", ".", "-", " ", " ", "+", "😀", "\n", "(", "٣"),
        *(
            "1.2.3.4",
            "255",
            "256",
            "0000000000007",
            "4111 1111 1111 1111",
            "+44 20 7946 0958",
            "0",
        ),
    ]
    rng = random.Random(6)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12)))) for n in range(1500)
    ]
    rows += [
        rows[7],
        rows[8],
        (None, "a@b.example"),
        (7, "1.1.1.1"),
        *make_edge_case_rows(),
    ]
    sanitized_df = sanitize(documents(spark, rows), min_support=10_000)
    spans = [
        (n, [s[:3] for s in spans])
        for n, spans in values(sanitized_df, "doc_id", "spans")
    ]
    assert sorted(spans, key=repr) == sorted(
        ((n, detect_pii_spans(t)) for n, t in rows), key=repr
    )
    assert sanitized_df.filter(
        "size(spans) = 0 AND sanitized IS DISTINCT FROM text"
    ).isEmpty()
    assert_extra_columns_preserved(sanitized_df)


def test_disclosing_terms_are_generalised_or_masked(spark, no_broadcasts):
    cases = {
        "﻿😀 Quixley of the marshlands: q@mail.example once": (
            "﻿😀 [TERM] of the mar*: [EMAIL] once"
        ),
        "Q@MAIL.example﻿ is QUIXLEY, the Marshlands.": "[EMAIL]﻿ is [TERM], the mar*.",
        "Only Zedwick has 10.0.0.1 here": "Only Zedwick has [IP] here",
        "call +1 0000 0000 0009 now": "call [PHONE] now",
        "Zedwick again": "Zedwick again",
        "x" * 300_000 + " " + "1" * 300_000: "x" * 300_000 + " " + "1" * 300_000,
        "a@b" + ".c" * 100_000: "[EMAIL]",
        "é 1.1.1.1, " * 20_000: "é [IP], " * 20_000,
    }
    cases |= {
        text: text for text in (f"the market of {random_text(n, 5)}" for n in range(40))
    }
    sanitized_df = sanitize(documents(spark, enumerate(cases)))
    assert dict(values(sanitized_df, "text", "sanitized")) == cases


def collect_masked_terms(spark, texts):
    rows = values(sanitize(documents(spark, enumerate(texts))), "doc_id", "spans")
    return [
        [span[:3] for span in spans if span.kind == "term"] for _, spans in sorted(rows)
    ]


@pytest.mark.parametrize("mirrors", [1, 3])
def test_intermediate_rows_scale_linearly_with_directory_page_length(
    spark, monkeypatch, mirrors
):
    def make_texts(n_people):
        entries = [f"Name{n}q u{n}@mail.example" for n in range(n_people)]
        mentions = [f"ask {entry} about it" for entry in entries]
        return [*[" ".join(entries)] * mirrors, *mentions, *["it"] * 50]

    terms = collect_masked_terms(spark, make_texts(60))
    assert terms == list(find_disclosing_terms(make_texts(60))) and len(terms[0]) == 60

    materialized_dfs = []
    original_materialize = personal_data.materialize
    monkeypatch.setattr(
        personal_data,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    sanitized_df = sanitize(documents(spark, enumerate(make_texts(20_000))))
    assert (
        sanitized_df.filter("doc_id = 0").first().sanitized.count("[EMAIL]") == 20_000
    )
    assert max(df.count() for df in materialized_dfs if "start" not in df.columns) < (
        10 * 20_000 * mirrors
    )


def test_cooccurrence_counts_combine_overlapping_lists_and_short_mentions(
    spark, no_broadcasts
):
    rng = random.Random(8)

    def make_text(n_emails, n_words):
        emails = [f"u{n}@mail.example" for n in rng.sample(range(150), n_emails)]
        return " ".join([*emails, *(f"w{n}" for n in rng.sample(range(200), n_words))])

    texts = [
        *(make_text(30, 40) for _ in range(8)),
        *(make_text(3, 4) for _ in range(150)),
        *["it"] * 300,
    ]
    terms = collect_masked_terms(spark, texts)
    assert terms == list(find_disclosing_terms(texts))
    assert 0 < sum(map(len, terms[:8])) < 8 * 40 and any(terms[8:])


def test_pii_report_matches_reference_on_generated_corpus(spark, sample):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    rows = read_rows(sample, "documents")
    expected = []
    for row, term_spans in zip(
        rows, find_disclosing_terms([row["text"] for row in rows]), strict=True
    ):
        pii_spans = detect_pii_spans(row["text"])
        counts = (sum(span[0] == kind for span in pii_spans) for kind in PII_DETECTORS)
        digest = hashlib.sha256(format_spans(pii_spans).encode()).hexdigest()
        spans = format_spans(sorted(pii_spans + term_spans, key=lambda span: span[1]))
        expected.append((row["doc_id"], *counts, digest, spans))
    assert sorted(values(personal_data_spans(spark, str(sample)))) == sorted(expected)
    assert any("term" in row[-1] for row in expected)
