import random
from collections import Counter

import pytest

from matchlake.llm.quality import (
    STRONGEST_PRIOR,
    WEAKEST_PRIOR,
    estimate_prior_strength,
    score_quality,
    url_levels,
)
from matchlake.llm.queries import run_quality_scores
from matchlake.llm.tables import read_corpus_table
from tests.llm.support import (
    create_df,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "doc_id long, text string, url string"
LABELS_SCHEMA = "doc_id long, label int"
GROUPS_SCHEMA = "n long, good double, prior double, parent_n long"


def test_held_out_accuracy(spark, medium_dir):
    scored = run_quality_scores(spark, medium_dir)
    held_out = (
        scored.filter("held_out")
        .join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert scored.count() == read_corpus_table(spark, medium_dir, "documents").count()
    assert sum(row.predicted == row.quality for row in held_out) / len(held_out) > 0.96


def test_recovers_known_prior_strength(spark):
    rng = random.Random(1)
    sizes = [rng.choice([1, 5, 40]) for _ in range(3000)]
    groups = [
        (n, rng.binomialvariate(n, rng.betavariate(7, 3)), 0.7, sum(sizes))
        for n in sizes
    ]
    assert estimate_prior_strength(
        create_df(spark, groups, GROUPS_SCHEMA), parents=1
    ) == pytest.approx(10, rel=0.15)
    assert (
        estimate_prior_strength(
            create_df(spark, [(10, 7, 0.7, 50)] * 5, GROUPS_SCHEMA), parents=1
        )
        == STRONGEST_PRIOR
    )


def test_site_priors_rank_identical_texts_with_shrinkage_for_sparse_sites(
    spark, as_if_huge
):
    # (positive, negative) label counts per site. Each site also has one unlabelled document with a negative ID.
    sites = {
        "fine/a": (58, 2),
        "fine/b": (57, 3),
        "fine/spam": (6, 24),
        "fine/new": (0, 0),
        "poor/a": (3, 57),
    }
    sites |= {
        "poor/b": (2, 58),
        "poor/new": (0, 0),
        "tiny/a": (1, 0),
        "unseen/a": (0, 0),
    }
    sites |= {f"usual{n}/{path}": (15, 15) for n in range(10) for path in "ab"}
    site_labels = [
        (site, label)
        for site, (n_pos, n_neg) in sites.items()
        for label in [1] * n_pos + [0] * n_neg
    ]
    unlabelled_ids = {site: -i for i, site in enumerate(sites, 1)}
    doc_sites = [
        *((doc_id, site) for site, doc_id in unlabelled_ids.items()),
        *enumerate(site for site, _ in site_labels),
    ]
    docs = create_df(
        spark,
        [
            (doc_id, "The same words.", f"https://{site}/page")
            for doc_id, site in doc_sites
        ],
        PAGES_SCHEMA,
    )
    labels = create_df(
        spark, list(enumerate(label for _, label in site_labels)), LABELS_SCHEMA
    )
    scores_by_id = dict(
        collect_sorted_tuples(
            score_quality(docs, labels, url_levels()), "doc_id", "score"
        )
    )
    scores = {site: scores_by_id[doc_id] for site, doc_id in unlabelled_ids.items()}
    assert (
        scores["fine/a"]
        > 0.85
        > scores["fine/new"]
        > scores["tiny/a"]
        > scores["unseen/a"]
        > scores["fine/spam"]
    )
    assert scores["poor/a"] < scores["poor/new"] < 0.2 and scores[
        "unseen/a"
    ] == pytest.approx(0.5, abs=0.03)


def test_handles_edge_case_rows(spark):
    good_text, bad_text = "A plain sentence, with an end.", "### $$$ ### $$$ ###"
    rows = [
        (n, good_text if n % 2 else bad_text, f"https://h{n % 3}.example/")
        for n in range(30)
    ]
    rows += [
        (30, None, None),
        (31, "", "nowhere"),
        (32, good_text * 20_000, None),
        (None, good_text, None),
        (1, good_text, None),
    ]
    labels = [(n, n % 2) for n in range(20)] + [(0, 0), (None, 1), (21, None), (99, 1)]
    docs, labels = (
        with_conflicting_columns(create_df(spark, *table))
        for table in ((rows, PAGES_SCHEMA), (labels, LABELS_SCHEMA))
    )
    scored = score_quality(docs, labels, url_levels(), max_examples=15).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        (row.score > 0.5) == row.doc_id % 2 for row in scored if row.doc_id in range(30)
    )


def test_empty_tables(spark):
    docs = create_df(spark, [(1, "a", "x"), (2, None, "y")], PAGES_SCHEMA)
    labels = create_df(spark, [], LABELS_SCHEMA)
    assert collect_sorted_tuples(score_quality(docs, labels, ["url"])) == [
        (1, 0.5, 0.5, 0.5),
        (2, 0.5, 0.5, 0.5),
    ]
    assert collect_sorted_tuples(score_quality(docs.limit(0), labels, ["url"])) == []


def reference_priors(sites, outcomes):
    """Return the base rate and each document's leave-one-out prior over the corpus, host and path hierarchy."""
    n, positives, rates = Counter(), Counter(), {(): sum(outcomes) / len(outcomes)}
    for site, outcome in zip(sites, outcomes):
        n.update(site[:depth] for depth in range(3))
        positives.update({site[:depth]: outcome for depth in range(3)})
    priors = [rates[()]] * len(sites)
    for depth in (1, 2):
        parent_rates = {site[:depth]: rates[site[: depth - 1]] for site in sites}
        chi_square = sum(
            (positives[key] - n[key] * p) ** 2 / (n[key] * p * (1 - p))
            for key, p in parent_rates.items()
        )
        adjusted_n = sum(n[key] - n[key] ** 2 / n[key[:-1]] for key in parent_rates)
        dof = len(parent_rates) - len({key[:-1] for key in parent_rates})
        strength = max((adjusted_n - dof) / (chi_square - dof) - 1, WEAKEST_PRIOR)
        rates |= {
            key: (positives[key] + strength * p) / (n[key] + strength)
            for key, p in parent_rates.items()
        }
        doc_groups = zip((site[:depth] for site in sites), outcomes, priors)
        priors = [
            (positives[key] - outcome + strength * p) / (n[key] - 1 + strength)
            for key, outcome, p in doc_groups
        ]
    return rates[()], priors


def test_priors_and_scores_match_reference(spark):
    rng = random.Random(2)
    sites = [(rng.randrange(5), rng.randrange(3)) for _ in range(400)]
    labels = {
        n: int(rng.random() < 0.12 * host + 0.25 * path)
        for n, (host, path) in enumerate(sites)
        if n % 5
    }
    rows = [
        (n, prose(rng, rng.randint(3, 9) + labels.get(n, 0)), *site)
        for n, site in enumerate(sites)
    ]
    docs = create_df(spark, rows, "doc_id long, text string, host int, path int")
    scored = sorted(
        score_quality(
            docs,
            create_df(spark, list(labels.items()), LABELS_SCHEMA),
            ["host", "path"],
        ).collect()
    )
    base_rate, priors = reference_priors(
        sites, [labels.get(row.doc_id, row.text_score) for row in scored]
    )
    for row, prior in zip(scored, priors, strict=True):
        pos_weight = row.text_score * prior / base_rate
        neg_weight = (1 - row.text_score) * (1 - prior) / (1 - base_rate)
        assert (row.site_prior, row.score) == pytest.approx(
            (prior, pos_weight / (pos_weight + neg_weight))
        )
