"""Score toxicity with a classifier trained to be invariant to the identity group a sentence mentions.

Abusive text often mentions a group, so a standard classifier learns to flag the identity term. Counterfactual logit
pairing (Garg et al., 2019) swaps the identity terms of each labelled sentence and penalises the change in its logit.
For a linear model, that change is the logit of the difference between the two feature vectors. The difference is passed
to the logistic regression once with each label, which adds the penalty 2 log cosh(change / 2) to the loss.

Features are restricted to terms that are more frequent in toxic texts. Otherwise the model could avoid the penalty by
classifying any text as toxic if it lacks the words that harmless texts use in place of an identity term.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.learning.vectors import with_sparse_features
from matchlake.llm.batches import sizes_to_offsets, make_text_udf, split_text_batches
from matchlake.llm.classifiers import MAX_EXAMPLES, sigmoid, sample_labelled_rows
from matchlake.llm.tables import deduplicate_by_id
from matchlake.llm.words import ALPHANUMERIC, Words
from matchlake.operators.partitioning import core_count

# Groups of interchangeable identity terms. The first entry in each is a neutral placeholder.
IDENTITY_TERMS = (
    "other gay lesbian bisexual transgender queer homosexual heterosexual straight".split(),
    "other muslim jewish christian catholic hindu buddhist sikh atheist".split(),
    "people muslims jews christians catholics hindus buddhists sikhs atheists".split(),
    "other black white asian african european american arab latino mexican indian chinese".split(),
    "people asians africans europeans americans arabs latinos mexicans indians immigrants refugees".split(),
    "other female male nonbinary elderly young deaf blind disabled".split(),
    "person woman man girl boy".split(),
    "people women men girls boys gays lesbians".split(),
)

PAIRING_WEIGHT = 5.0
PAIR_BATCH_SIZE = 1000

# A term is a word or a prefix of one of these lengths. Prefixes let rare forms of an insult share weights with others.
STEM_LENGTHS = (4, 6)

# Minimum likelihood-ratio (G-test) statistic for selecting a term as a feature, corresponding to p = 0.001.
MIN_EVIDENCE = 10.83

# Value of the constant feature that models the intercept. A large value leaves the intercept almost unregularized.
INTERCEPT_FEATURE = 3.0
# Elastic net penalty for each weight w: REG_PARAM * (L1_RATIO * |w| + (1 - L1_RATIO) * w^2 / 2).
REG_PARAM = 0.3
L1_RATIO = 0.9
MAX_ITERATIONS = 150


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model in which a text's log odds are the intercept plus the weights of the terms it contains."""

    intercept: float
    weights: dict[str, float]


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, a matrix of term indices with one column per word, and each word's text index."""
    # Treat typographic quotes, dashes and spaces as word separators, like their ASCII equivalents.
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " "
    )
    words = Words(normalized, ALPHANUMERIC)
    distinct_words, codes = words.encoded
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, n), "*" * n, ""
        )
        for n in STEM_LENGTHS
    ]
    terms = pa.concat_arrays([distinct_words, *stems]).dictionary_encode()
    return (
        terms.dictionary,
        terms.indices.to_numpy().reshape(len(stems) + 1, -1)[:, codes],
        words.owners(),
    )


def _distinct_pairs(
    text_indices: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((text_indices << 32 | term_indices)[term_indices >= 0])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)


def _lookup_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, vocabulary index) pairs for the in-vocabulary terms of each text."""
    terms, term_indices, text_indices = _extract_terms(texts)
    return _distinct_pairs(
        text_indices,
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_indices],
    )


def _term_index_lists(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    text_indices, term_indices = _lookup_terms(texts, vocabulary)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        term_indices.astype(np.int32),
    )


def _select_toxic_terms(
    examples: DataFrame, num_examples: int, num_toxic: int
) -> list[str]:
    """Return all terms in the bounded sample that are significantly associated with the toxic label."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            terms, term_indices, text_indices = _extract_terms(batch["text"])
            text_indices, term_indices = _distinct_pairs(text_indices, term_indices)
            toxic_term_indices = term_indices[
                batch["label"].to_numpy()[text_indices] == 1
            ]
            counts = [
                np.bincount(indices, minlength=len(terms))
                for indices in (term_indices, toxic_term_indices)
            ]
            yield pa.record_batch([terms, *counts], ["term", "n", "toxic"])

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0)
            for count in (positives, total - positives)
        )

    doc_freq, toxic_freq = F.sum("n"), F.sum("toxic")
    g_statistic = 2 * (
        log_likelihood(toxic_freq, doc_freq)
        + log_likelihood(num_toxic - toxic_freq, num_examples - doc_freq)
        - log_likelihood(F.lit(num_toxic), F.lit(num_examples))
    )
    term_groups = examples.mapInArrow(
        count_partition_terms, "term string, n long, toxic long"
    ).groupBy("term")
    is_predictive = (g_statistic >= MIN_EVIDENCE) & (
        toxic_freq * num_examples > doc_freq * num_toxic
    )
    return sorted(
        row.term
        for row in term_groups.agg(is_predictive.alias("tells"))
        .filter("tells")
        .collect()
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield a lowercased (original, counterfactual) sentence pair for every identity term substitution."""
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        tokens = re.split(r"([\W_]+)", sentence)
        for terms in identity_terms:
            for matched_term in sorted(set(tokens).intersection(terms[1:])):
                for replacement in terms:
                    if replacement != matched_term:
                        yield sentence, "".join(
                            replacement if token == matched_term else token
                            for token in tokens
                        )


def _counterfactual_feature_deltas(
    examples: DataFrame, vocabulary: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each distinct feature delta as `indices` and `values`, with the number of `swaps` that produce it."""
    identity_pattern = "|".join(
        re.escape(term) for terms in identity_terms for term in terms[1:]
    )

    def count_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        delta_counts = Counter()
        for batch in split_text_batches(batches):
            has_identity_term = pc.match_substring_regex(
                batch["text"], rf"(?i)(?:^|\PL)(?:{identity_pattern})(?:\PL|$)"
            )
            texts = batch["text"].filter(has_identity_term).to_pylist()
            sentences = chain.from_iterable(
                pair
                for text in texts
                for pair in generate_counterfactuals(text, identity_terms)
            )
            for sentence_batch in batched(sentences, 2 * PAIR_BATCH_SIZE):
                feature_sets = map(
                    frozenset,
                    _term_index_lists(pa.array(sentence_batch), vocabulary).to_pylist(),
                )
                delta_counts.update(
                    (original - swapped, swapped - original)
                    for original, swapped in batched(feature_sets, 2)
                    if original != swapped
                )
        for (removed, added), num_swaps in delta_counts.items():
            indices = sorted(removed | added)
            values = [1.0 if index in removed else -1.0 for index in indices]
            yield pa.record_batch(
                {"indices": [indices], "values": [values], "swaps": [num_swaps]}
            )

    deltas = examples.mapInArrow(
        count_deltas, "indices array<long>, values array<double>, swaps long"
    )
    return deltas.groupBy("indices", "values").agg(F.sum("swaps").alias("swaps"))


def _fit_regression(train_df: DataFrame, num_features: int) -> list[float]:
    """Fit a sparse logistic regression on `indices`, `values`, `label` and `weight`, and return its coefficients."""
    train_df = with_sparse_features(
        train_df.repartition(core_count(train_df)), num_features
    )
    reg_param = REG_PARAM / train_df.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    estimator.setRegParam(reg_param).setElasticNetParam(L1_RATIO)
    return estimator.fit(train_df).coefficients.toArray().tolist()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing_weight: float = PAIRING_WEIGHT,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on the `text` of at most `max_examples` documents with a `label` in `labels` (1 if toxic, else 0).

    Each identity term swap is weighted as `pairing_weight` examples. A weight of 0, or examples without identity
    terms, gives a standard classifier. Null labels are ignored, null texts are treated as empty, and null and
    duplicate ids are handled by `deduplicate_by_id`. Unless both classes are present, the model predicts a constant
    score, which is 0.5 if there are no examples.
    """
    examples = sample_labelled_rows(
        deduplicate_by_id(docs).select("doc_id", "text"), labels, max_examples
    )
    num_examples, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    terms = (
        _select_toxic_terms(examples, num_examples, num_toxic)
        if 0 < num_toxic < num_examples
        else []
    )
    if not terms:
        return ToxicityModel(
            math.log((num_toxic + 1) / (num_examples - num_toxic + 1)), {}
        )
    vocabulary = pa.array(terms)
    term_indices = make_text_udf(
        lambda texts: _term_index_lists(texts, vocabulary), "array<int>"
    )("text")
    train_df = examples.select(term_indices.alias("present"), "label").selectExpr(
        f"array_append(present, {len(terms)}) AS indices",
        f"array_append(array_repeat(1D, size(present)), {INTERCEPT_FEATURE}D) AS values",
        "label",
        "1D AS weight",
    )
    # MLlib ignores zero-variance features. An all-zero row makes the intercept feature vary without affecting the fit.
    train_df = train_df.union(
        docs.sparkSession.range(1).selectExpr(
            "array()", "array()", "0D", f"{num_examples}D"
        )
    )
    if pairing_weight:
        deltas = _counterfactual_feature_deltas(examples, vocabulary, identity_terms)
        sample_weight = F.col("swaps") * pairing_weight / 2
        train_df = train_df.union(
            deltas.select(
                "indices", "values", F.explode(F.lit([0.0, 1.0])), sample_weight
            )
        )
    *weights, intercept = _fit_regression(train_df, len(terms) + 1)
    return ToxicityModel(
        intercept * INTERCEPT_FEATURE,
        {term: weight for term, weight in zip(terms, weights) if weight},
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with the probability that `text` as a whole is toxic.

    Every row is kept and scored independently. A null or empty text has no terms, so only the intercept applies.
    """
    vocabulary = pa.array(model.weights.keys(), pa.string())
    weights = np.fromiter(model.weights.values(), np.float64)

    def sum_term_weights(texts: pa.Array) -> pa.Array:
        text_indices, term_indices = _lookup_terms(texts, vocabulary)
        return pa.array(
            np.bincount(text_indices, weights[term_indices], len(texts)), pa.float64()
        )

    return docs.withColumn(
        "score",
        sigmoid(model.intercept + make_text_udf(sum_term_weights, "double")("text")),
    )
