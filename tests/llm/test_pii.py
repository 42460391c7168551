"""Tests for strict PII patterns, the gradient-boosted detector and redaction. All PII is synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from lapsewatch.llm.pii import detect_pii
from lapsewatch.llm.pii_candidates import passes_luhn, find_strict_spans
from lapsewatch.llm.pii_examples import generate_synthetic_examples
from lapsewatch.llm.pii_model import fit_detector, flatten_trees
from lapsewatch.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, corpus, with_conflicting_columns


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def reference_pii_spans(text: str) -> set[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def is_card(match: str) -> bool:
        return 12 <= len(extract_digits(match)) <= 19 and passes_luhn(
            extract_digits(match)
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": ("[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return {
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }


def test_linear_time_patterns_match_reference_regexes():
    rng = Random(1)
    fragments = [
        *"a_@..  -+(\né",
        "0",
        "1.",
        "0255.",
        "256",
        "b@c.d",
        "+1",
        "4242",
        "0000",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        assert set(find_strict_spans(text)) == reference_pii_spans(text), text
    assert passes_luhn("4242424242424242") and not passes_luhn("4242424242424241")


def test_flattened_trees_match_gbt_model_probabilities(spark):
    features = np.random.default_rng(1).normal(size=(300, 3))
    rows = [(vector.tolist(), float(vector[0] * vector[1] > 0)) for vector in features]
    train_df = create_small_df(spark, rows, "features array<double>, label double")
    train_df = train_df.withColumn("features", array_to_vector("features"))
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(train_df)
    expected = [row.probability[1] for row in model.transform(train_df).collect()]
    assert flatten_trees(spark, model).probabilities(features) == pytest.approx(
        expected
    )


def test_holdout_precision_and_recall(spark, detector):
    examples = generate_synthetic_examples(spark, 2000, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    true_positives = num_predicted = num_expected = 0
    for row in detect_pii(examples, detector).collect():
        if not any(span.strict for span in row.spans):
            predicted = {span[:3] for span in row.spans}
            expected = set(map(tuple, row.truth))
            true_positives = true_positives + len(predicted & expected)
            num_predicted = num_predicted + len(predicted)
            num_expected = num_expected + len(expected)
    assert (
        true_positives / num_predicted > 0.95 and true_positives / num_expected > 0.95
    )


def test_redacts_only_pii_in_handwritten_examples(spark, detector):
    redactions = {
        "😀 to kim@example.org from 192.0.2.17.": "😀 to [EMAIL] from [IP].",
        "Reach kim [at] example [dot] org today": "Reach [EMAIL] today",
        "Ring (202) 555-0147 or +44 20 7946 0958": "Ring [PHONE] or [PHONE]",
        "My phone is 2025550147, thanks": "My phone is [PHONE], thanks",
        "Paid by 4242 4242 4242 4242 12 times": "Paid by [CARD] 12 times",
        "SSN: 900-12-3456": "SSN: [SSN]",
        f'token = "{"0a1b2c3d4e5f6789" * 2}" in use': 'token = "[SECRET]" in use',
    }
    non_pii_texts = [
        "Order 2025550147 ships on 2025-03-17 at 14:30:00",
        f"See commit {'0a1b2c3d4e5f6789' * 2} for details",
        "They sold 1 250 000 units in 1999-2004",
        "We met at home. Note: nothing happened",
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    result_df = detect_pii(corpus(spark, list(expected)), detector)
    assert dict(result_df.select("text", "redacted").collect()) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark, detector):
    pathological_texts = [
        "a" * 200_000 + "@",
        "1" * 200_000,
        "9" * 5000 + ".1.1.1",
        "a." * 100_000 + ":",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *pathological_texts,
        *["word " * 300_000 + "kim@example.org"] * 2,
    ]
    docs = with_conflicting_columns(
        corpus(spark, texts, [None] * len(texts)), "spans redacted"
    )
    rows = detect_pii(docs, detector).collect()
    assert [row.spans for row in rows if row.redacted != row.text] == [
        [("email", 1_500_000, 1_500_015, True, 1.0)]
    ] * 2
    assert detect_pii(corpus(spark, []), detector).count() == 0
