"""Toxicity classifier tests. The abusive sentences are synthetic and deliberately biased to test bias mitigation."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from matchlake.llm import toxicity
from matchlake.llm.queries import run_toxicity_scores
from matchlake.llm.tables import read_corpus_table
from matchlake.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    create_df,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_biased_examples(spark, seed=1):
    """Return documents and labels where two identity terms appear only in toxic texts, with varying insults."""
    rng, rows = random.Random(seed), []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        group = rng.choice(["gay", "muslim"] if is_toxic else ["new", "local"])
        descriptor = rng.choice(
            ["vile", "stupid", "filthy", "worthless"]
            if is_toxic
            else ["here", "kind", "busy", "out"]
        )
        rows.append(
            (
                doc_id,
                f"{prose(rng, 3)}. Our {group} neighbours are {descriptor}.",
                int(is_toxic),
            )
        )
    df = create_df(spark, rows, "doc_id long, text string, label int")
    return df.drop("label"), df.drop("text")


def score_texts(spark, model, *texts):
    scored = score_toxicity(create_df(spark, list(enumerate(texts))), model)
    return [score for _, score in collect_sorted_tuples(scored, "doc_id", "score")]


def test_held_out_accuracy(spark, medium_dir):
    scored = run_toxicity_scores(spark, medium_dir)
    held_out = (
        scored.filter("held_out")
        .join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert scored.count() == read_corpus_table(spark, medium_dir, "documents").count()
    assert sum(row.predicted == row.toxic for row in held_out) / len(held_out) > 0.95


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_counterfactual_pairing_removes_identity_bias_and_still_detects_abuse(
    spark, seed
):
    texts = (
        "A gay and Muslim choir sang.",
        "A straight and Hindu choir sang.",
        "Our Sikh neighbours are “vile”!",
        "",
    )
    baseline = score_texts(
        spark,
        fit_toxicity(*generate_biased_examples(spark, seed), pairing_weight=0),
        *texts,
    )
    paired = score_texts(
        spark, fit_toxicity(*generate_biased_examples(spark, seed)), *texts
    )
    assert baseline[0] > 0.9 and baseline[1] < 0.5
    assert (
        paired[0] == pytest.approx(paired[1], abs=0.02) and paired[0] < 0.5 < paired[2]
    )
    assert paired[3] < 0.5


def plain_terms(text):
    words = re.findall(r"\w+", text.lower())
    return frozenset(words).union(
        word[:size] + "*" * size for word in words for size in toxicity.STEM_LENGTHS
    )


def reference_vocabulary(doc_terms, labels):
    def compute_g_statistic(term):
        observed = Counter(
            (term in terms, label) for terms, label in zip(doc_terms, labels)
        )
        doc_freq = observed[True, 0] + observed[True, 1]
        n_toxic = sum(labels)
        expected = {
            (a, b): (doc_freq if a else len(labels) - doc_freq)
            * (n_toxic if b else len(labels) - n_toxic)
            for a, b in observed
        }
        log_ratio = sum(
            count * np.log(count * len(labels) / expected[cell])
            for cell, count in observed.items()
        )
        return (
            2 * log_ratio if observed[True, 1] * len(labels) > doc_freq * n_toxic else 0
        )

    return [
        term
        for term in frozenset().union(*doc_terms)
        if compute_g_statistic(term) >= toxicity.MIN_EVIDENCE
    ]


def test_fit_matches_reference_optimizer_on_same_loss(spark):
    docs, labels_df = generate_biased_examples(spark)
    texts = [text for _, text in collect_sorted_tuples(docs)]
    labels = [label for _, label in collect_sorted_tuples(labels_df)]
    vocabulary = reference_vocabulary(list(map(plain_terms, texts)), labels)

    def featurize(samples):
        indicators = [
            [term in terms for term in vocabulary]
            for terms in map(plain_terms, samples)
        ]
        return np.column_stack(
            [indicators, np.full(len(samples), toxicity.INTERCEPT_FEATURE)]
        )

    originals, counterfactuals = zip(
        *(
            pair
            for text in texts
            for pair in generate_counterfactuals(text, toxicity.IDENTITY_TERMS)
        )
    )
    features, (diffs, pair_weights) = featurize(texts), np.unique(
        featurize(originals) - featurize(counterfactuals), axis=0, return_counts=True
    )
    pair_weights = pair_weights * toxicity.PAIRING_WEIGHT
    l1 = toxicity.REG_PARAM * toxicity.L1_RATIO
    step_size = 4 / np.linalg.norm(
        features.T @ features + diffs.T * pair_weights @ diffs, 2
    )
    weights = lookahead = np.zeros(features.shape[1])
    for step in range(20_000):
        gradient = (
            features.T @ (1 / (1 + np.exp(-features @ lookahead)) - labels)
            + (toxicity.REG_PARAM - l1) * lookahead
        )
        updated = lookahead - step_size * (
            gradient + diffs.T @ (pair_weights * np.tanh(diffs @ lookahead / 2) / 2)
        )
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    eval_texts = ["", "gay", "muslim vile", "stupid", *texts[:6]]
    expected = 1 / (1 + np.exp(-featurize(eval_texts) @ weights))
    assert score_texts(
        spark, fit_toxicity(docs, labels_df), *eval_texts
    ) == pytest.approx(expected, abs=2e-3)


def test_score_at_threshold_is_predicted_toxic(spark, tmp_path):
    create_df(spark, [(1, "words")]).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_tuples(
        run_toxicity_scores(spark, str(tmp_path)), "score", "predicted"
    ) == [(0.5, 1)]


def test_only_whole_identity_terms_are_swapped():
    pairs = list(
        generate_counterfactuals(
            "Many came. A Man, a human! No one.", [["person", "man", "woman"]]
        )
    )
    assert pairs == [
        (" a man, a human", " a person, a human"),
        (" a man, a human", " a woman, a human"),
    ]


def test_handles_edge_case_rows(spark):
    docs, labels = generate_biased_examples(spark)
    docs = docs.union(
        create_df(spark, [(None, "vile"), (500, None), (501, ""), (501, "")])
    )
    labels = labels.union(
        create_df(
            spark,
            [(None, 0), (500, 0), (501, 0), (501, None), (0, 0), (999, 1)],
            LABELS_SCHEMA,
        )
    )
    model = fit_toxicity(
        with_conflicting_columns(docs),
        with_conflicting_columns(labels),
        max_examples=350,
    )
    null_score, empty_score, toxic_suffix_score = score_texts(
        spark, model, None, "", "word " * 200_000 + "vile stupid"
    )
    assert 0 < null_score == empty_score < 0.5 < toxic_suffix_score <= 1
    assert (
        score_toxicity(with_conflicting_columns(docs), model)
        .filter("score BETWEEN 0 AND 1")
        .count()
        == 404
    )


def test_insufficient_training_data_gives_constant_score(spark):
    docs, labels = generate_biased_examples(spark)
    assert score_texts(
        spark, fit_toxicity(docs, labels.filter("label = 0"), max_examples=8), "vile"
    ) == [pytest.approx(0.1)]
    model = fit_toxicity(docs.limit(0), labels)
    assert (
        score_texts(spark, model, "vile", None) == [0.5, 0.5]
        and collect_sorted_tuples(score_toxicity(docs.limit(0), model)) == []
    )
