"""Test base PII spans against a Python regex reference, and additional spans against injected examples.

All names, addresses, numbers and keys in this module are synthetic test data.
"""

import math
import random
import re
from itertools import product

import pytest

from shelfcast.llm.pii_spans import (
    SpanClassifier,
    estimate_reliabilities,
    detect_pii,
    train_classifier,
)
from shelfcast.llm.queries import personal_data
from shelfcast.llm.redaction import redact_pii
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_edge_case_documents,
    generate_prose,
)
from tests.llm.plain import sha256_hex


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(digits(text)))
    )
    return (
        13 <= len(digits(text)) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_base_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_pii_spans(spark, texts: list[str]) -> list[list[tuple]]:
    """Return the (kind, matched text) pairs detected in each text."""
    rows = (
        detect_pii(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(texts, rows)
    ]


def test_base_spans_match_reference_on_edge_cases_and_random_input(spark):
    rng = random.Random(1)
    fragments = [
        *"0 1 25 256 007 . . - + @ _ ( ) a é 😀 b.c 1.2.3.4 a@b.c +1 4111111111111111 0000000".split(),
        " ",
        "\n",
    ]
    texts = [
        "a@b.c_d@e.f",
        "a@b@c.d",
        "999.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        "1 4111 1111 1111 1111 000",
    ]
    texts += [
        "+1 (2) 3456789).",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)),
    ]
    rows = [
        *enumerate(texts),
        *generate_edge_case_documents(),
        *[(None, "😀 a@b.c")] * 2,
    ]
    detected = detect_pii(documents(spark, rows)).collect()
    expected = [(doc_id, reference_base_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(BASE_DETECTORS)
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.is_base])
        for row in detected
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_long_repetitive_texts_and_many_spans(spark):
    long_texts = [
        "a" * 500_000 + " @ 1",
        "7" * 500_000,
        "1 " * 250_000,
        "Ab " * 100_000,
        "+1" + "(" * 500_000,
    ]
    detected = detect_pii_spans(
        spark, [*long_texts, "a@b" + ".c" * 200_000, "é 10.0.0.1 " * 30_000]
    )
    assert list(map(len, detected)) == [0, 0, 0, 0, 0, 1, 30_000]
    assert set(detected[-1]) == {("ip", "10.0.0.1")}


def test_votes_detect_additional_pii_without_false_positives(spark):
    secret_key = "9f2c4e7a1b8d3f60a5c7e9b1d3f5a7c9"
    positives = {
        "spelled_email": ("Write to", "kim.lo [at] mail [dot] org"),
        "ipv6": ("From the host", "2001:db8::8a2e:370:7334"),
        "local_phone": ("Please call", "(212) 555-0142"),
        "account_number": ("My account is", "4829 1047 3356 2211"),
        "iban": ("Pay to", "DE89 3704 0044 0532 0130 00"),
        "national_id": ("The SSN is", "219-09-9998"),
        "birth_date": ("She was born on", "1984-03-07"),
        "secret": ("Set token =", secret_key),
        "address": ("He lives at", "42 Alder Grove Road"),
        "name": ("We met", "Maria Quillfeather"),
    }
    negatives = [
        f"See commit {secret_key}",
        "Published 2017-08-01",
        "At 12:30:45",
        "The Apache License",
    ]
    negatives += ["ISBN 978-3-16-148410-1", "Dial 800-555-0100"]
    negatives += [
        "Visit John Hopkins University",
        "Code DE00 3704 0044 0532 0130 00",
        "It took 1500000000124 ms",
    ]
    detected = detect_pii_spans(
        spark,
        [
            *(f"{prefix} {value} today." for prefix, value in positives.values()),
            *negatives,
        ],
    )
    assert detected == [
        *([(kind, value)] for kind, (_, value) in positives.items()),
        *[[]] * len(negatives),
    ]


def test_drops_additional_span_nested_in_base_span(spark):
    detected = detect_pii_spans(
        spark, ["call +1 (212) 555-0142", "card 4111 1111 1111 1111"]
    )
    assert detected == [
        [("phone", "+1 (212) 555-0142")],
        [("card", "4111 1111 1111 1111")],
    ]


def test_classifier_learns_context_not_covered_by_labeling_functions(spark):
    unknown_name_text = "the courier Zyx Plover delivered it"
    known_name_texts = [
        f"the courier {name} Plover delivered it"
        for name in ("Anna", "Luis", "Wei", "Olga") * 15
    ]
    location_texts = [
        f"{generate_prose(seed, 20)} near Upper Fogu valley" for seed in range(200)
    ]
    assert detect_pii_spans(spark, [unknown_name_text, *location_texts]) == [[]] * 201
    detected = detect_pii_spans(
        spark, [unknown_name_text, *location_texts, *known_name_texts]
    )
    assert detected[:201] == [[("name", "Zyx Plover")], *[[]] * 200] and all(
        detected[201:]
    )


def test_saved_classifier_detects_unknown_names_in_held_out_documents(spark, folder):
    def generate_corpus(seeds: range, given_names: list[str]) -> list[tuple]:
        """Generate documents where every fifth mentions a person and the rest mention a location."""
        rows = []
        for seed in seeds:
            first, last = (
                word.capitalize()
                for word in re.findall(r"\b[a-z]{6}\b", generate_prose(seed, 40))[:2]
            )
            person = f"the courier {random.Random(seed).choice(given_names or [first])} {last} delivered it"
            rows.append(
                (
                    seed,
                    f"{generate_prose(seed, 20)} so {f'near {first} {last} valley' if seed % 5 else person}",
                )
            )
        return rows

    train_classifier(
        documents(spark, generate_corpus(range(400), ["Anna", "Luis", "Wei"]))
    ).save(folder)
    held_out_df = documents(spark, generate_corpus(range(1000, 1200), []))
    result_df = detect_pii(held_out_df, classifier=SpanClassifier.load(folder))
    assert sorted(row.doc_id for row in result_df.collect() if row.spans) == list(
        range(1000, 1200, 5)
    )


def test_classifier_trained_without_candidates_falls_back_to_votes(spark):
    empty_classifier = train_classifier(documents(spark, []))
    (row,) = detect_pii(
        documents(spark, [(1, "Please call (212) 555-0142")]),
        classifier=empty_classifier,
    ).collect()
    assert [span.kind for span in row.spans] == ["local_phone"]


def reference_redact(text: str | None, spans: list) -> str | None:
    parts, cursor = [], 0
    for start, kind, end in sorted((span.start, span.kind, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def test_redaction_replaces_only_detected_spans_and_preserves_other_columns(spark):
    expected_by_text = {
        "😀 a@b.c\ufeff é +1 10.0.0.1 2345 end": "😀 <EMAIL>\ufeff é <PHONE> end",
        "a@b.c_d@e.f": "<EMAIL><EMAIL>",
        "é 10.0.0.1 " * 30_000: "é <IP> " * 30_000,
    }
    docs_df = documents(
        spark,
        [
            *enumerate(expected_by_text),
            *generate_edge_case_documents(),
            *[(None, "to a@b.c")] * 2,
        ],
    )
    detected = detect_pii(docs_df, keep=["text"]).collect()
    redacted_df = redact_pii(docs_df)
    extra_values = docs_df.first()[2:]
    rows = sort_rows(redacted_df)
    assert redacted_df.columns == docs_df.columns and set(
        expected_by_text.values()
    ) <= {row[1] for row in rows}
    assert rows == sort_rows(
        (row.doc_id, reference_redact(row.text, row.spans), *extra_values)
        for row in detected
    )
    assert len(rows) == docs_df.count()


def test_recovers_true_reliabilities_from_synthetic_votes():
    reliabilities = (0.95, 0.9, 0.6, 0.75)

    def compute_likelihood(votes: tuple, label: int) -> float:
        vote_probs = (
            {label: 0.6 * reliability, -label: 0.6 * (1 - reliability), 0: 0.4}
            for reliability in reliabilities
        )
        return math.prod(map(dict.get, vote_probs, votes))

    pattern_counts = {
        votes: round(
            1e8 * (compute_likelihood(votes, 1) + compute_likelihood(votes, -1))
        )
        for votes in product((-1, 0, 1), repeat=4)
    }
    assert estimate_reliabilities(pattern_counts, 4) == pytest.approx(
        reliabilities, abs=0.005
    )


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(documents(spark, [])).collect() == []


def test_query_returns_all_base_spans_and_does_not_flag_plain_prose(
    spark, sample_dir, sample_documents
):
    result_df = personal_data(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert len(rows_by_id) == len(sample_documents) and any(
        row.spans for row in rows_by_id.values()
    )
    for doc_id, text in sample_documents:
        expected_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(text)
        ]
        counts = [
            sum(entry.startswith(kind) for entry in expected_spans)
            for kind in BASE_DETECTORS
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            sha256_hex(",".join(expected_spans)),
        )
        assert (
            rows_by_id[doc_id].spans.split(",")[: len(expected_spans)] == expected_spans
        )
        assert re.search("[0-9@]", text) or not rows_by_id[doc_id].spans
