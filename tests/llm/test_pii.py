import hashlib
import random
import re

import numpy as np
import pytest

from tablefit.llm.label_model import estimate_reliabilities, fit_classifier, logistic
from tablefit.llm.pii import find_personal_data
from tablefit.llm.pii_labelers import GIVEN_NAMES
from tablefit.llm.queries import personal_data
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_sample_tables,
    documents,
    random_text,
    read_stored_rows,
)
from tests.support import assert_same_rows

# Synthetic test data: none of these addresses, numbers, keys or names belongs to a real person.
PII_EXAMPLES = [
    ("email", "write to {}", "kim.doe [at] mail [dot] example [dot] com"),
    ("phone", "call me on {}", "202-555-0143"),
    ("phone", "{}", "(415) 555-0199"),
    ("ssn", "SSN: {}", "123-45-6789"),
    ("iban", "{}", "DE89 3704 0044 0532 0130 00"),
    ("secret", 'token = "{}"', "0123456789abcdef0123456789abcdef01234567"),
    ("birthday", "born on {}", "March 3, 1980"),
    ("address", "{}", "12 Example Hill Road"),
    ("name", "Dear {},", "Zorvan Quellin"),
    ("name", "Ask {}", "Maria Exampleson"),
]
NON_PII_EXAMPLES = [
    "order 123-456-7890",
    "part 987-65-4321",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "updated 2024-01-02",
    "version 300.1.2.3",
    "4111111111111112",
    "in 1999 the Great Wall",
    "The The",
]
FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "@x.y",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "_",
    "%",
    "é",
    "😀",
    "\n",
]
FRAGMENTS += [
    "1",
    "25",
    "256",
    "0007",
    "1.2.3.4",
    "+1 555 0100 12",
    "4111 1111-1111 1111",
]


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(text)))
    )
    return 16 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_reference(spark, data_dir, tmp_path):
    rng = random.Random(4)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(3_000)
    ]
    for input_dir in write_sample_tables(tmp_path, list(enumerate(texts))), data_dir:
        spans_by_doc = {
            doc_id: reference_spans(text or "")
            for doc_id, text, _ in read_stored_rows(input_dir)
        }
        expected = [
            (
                doc_id,
                *(
                    sum(span.startswith(kind) for span in doc_spans)
                    for kind in REFERENCE_RULES
                ),
                hashlib.sha256(",".join(doc_spans).encode()).hexdigest(),
            )
            for doc_id, doc_spans in spans_by_doc.items()
        ]
        actual = personal_data(spark, input_dir).collect()
        assert_same_rows([row[:6] for row in actual], expected)
        assert all(
            set(spans_by_doc[row.doc_id]) <= set(row.spans.split(",")) for row in actual
        )


def test_classifier_detects_pii_and_ignores_non_pii(spark):
    rng, texts, expected = random.Random(5), [], []
    for kind, template, value in PII_EXAMPLES * 5:
        texts.append(
            f"{random_text(rng, 9)} 😀 {template.format(value)} {random_text(rng, 9)}"
        )
        expected.append([(kind, value)])
    for phrase in NON_PII_EXAMPLES * 5:
        texts.append(f"{random_text(rng, 9)} {phrase} {random_text(rng, 9)}")
        expected.append([])
    actual = sorted(find_personal_data(documents(spark, enumerate(texts))).collect())
    assert [
        [(s.kind, texts[doc_id][s.start : s.end]) for s in spans]
        for doc_id, spans in actual
    ] == expected


def test_classifier_learns_context_cue_not_covered_by_labelers(spark):
    rng = random.Random(13)

    def make_mention(cue, given_name=None):
        full_name = f"{given_name or random_text(rng, 1).title() + 'ina'} {random_text(rng, 1).title()}"
        return f"{random_text(rng, 3)} {cue} {full_name} {random_text(rng, 3)}"

    texts = [make_mention("patient") for _ in range(10)] + [
        make_mention("near") for _ in range(400)
    ]
    texts += [
        make_mention("patient", rng.choice(GIVEN_NAMES.split("|"))) for _ in range(400)
    ]
    actual = sorted(
        find_personal_data(
            documents(spark, enumerate(texts)), max_examples=600
        ).collect()
    )
    span_counts = np.array([len(row.spans) for row in actual])
    assert (
        span_counts[:10].mean() >= 0.8
        and span_counts[10:410].mean() <= 0.01
        and span_counts[410:].all()
    )


def test_handles_very_long_runs_and_many_spans(spark):
    fragments = ["1", "1 ", "1.", "a", "a@", "+1", "+1 ", "Ab ", "a dot ", "a-"]
    texts = [
        f"a@b{'.c' * 50_000}",
        "a@b.c " * 20_000,
        *(f"@ 7 {fragment * 50_000}" for fragment in fragments),
    ]
    span_counts_df = find_personal_data(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "size(spans)"
    )
    assert sorted(span_counts_df.collect())[:2] == [(0, 1), (1, 20_000)]


def test_recovers_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(6)
    reliabilities = np.array([0.95, 0.8, 0.65, 0.9])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels)
    vote_patterns = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_reliabilities(*vote_patterns) == pytest.approx(
        reliabilities, abs=0.01
    )


def test_classifier_fits_soft_labels():
    features = np.random.default_rng(7).normal(size=(1_000_000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    for prior in np.zeros(3), np.array([-6.0, 6.0, 6.0]):
        fitted_weights = fit_classifier(features, logistic(features @ weights), prior)
        assert fitted_weights == pytest.approx(weights, abs=1e-3)
