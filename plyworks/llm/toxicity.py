"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.documents import attach, unique_column_name
from plyworks.llm.lexicon import ENGLISH_LEXICON, Lexicon, normalize_words
from plyworks.sources.scratch import workspace

THRESHOLD = 0.7

_MATCHES_TYPE = pa.list_(pa.struct({"term": pa.string(), "density": pa.float64()}))
_SCORE_RESULT_TYPE = pa.struct({"score": pa.float64(), "matches": _MATCHES_TYPE})
_MAX_BUFFERED_COUNTS = 500_000
_MAX_TERM_LENGTH = 64
_FIT_STEPS = 1000
_PRIOR_VARIANCE = 30.0
# Maximum initial weight of a new term, and the number of neutral pseudo-examples that smooth it.
_NEW_TERM_WEIGHT, _UNDECIDED_EXAMPLES = 4.5, 2


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Add a document-level `score` (0 to 1), `predicted` (1 if score >= 0.7) and `matches`.

    Texts without matches, including null and empty ones, get the lexicon's minimum score.
    """

    @F.arrow_udf("score double, matches array<struct<term: string, density: double>>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = lexicon.matcher()
        for texts in batches:
            densities = (matcher.densities(text.as_py()) for text in texts)
            yield pa.array(
                [(lexicon.score(d), sorted(d.items())) for d in densities],
                _SCORE_RESULT_TYPE,
            )

    temp_col = unique_column_name(docs, "scored")
    score = F.col(temp_col)["score"]
    matches = F.col(temp_col)["matches"]
    output_cols = {
        "score": score,
        "predicted": (score >= THRESHOLD).cast("int"),
        "matches": matches,
    }
    return (
        docs.withColumn(temp_col, score_texts(F.make_valid_utf8("text")))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word's document frequency within a partition, overall and in toxic examples."""
    doc_counts, toxic_counts = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        columns = [
            list(doc_counts),
            list(doc_counts.values()),
            [toxic_counts[word] for word in doc_counts],
        ]
        doc_counts.clear()
        toxic_counts.clear()
        return pa.record_batch(columns, ["term", "in_any", "in_toxic"])

    for batch in batches:
        for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            unique_words = set(normalize_words(text.as_py()))
            doc_counts.update(unique_words)
            toxic_counts.update(unique_words if is_toxic else ())
            if len(doc_counts) > _MAX_BUFFERED_COUNTS:
                yield flush()
    if doc_counts:
        yield flush()


def _candidate_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return initial weights for words found in at least two more toxic than clean examples."""
    counts = examples.mapInArrow(
        _count_words, "term string, in_any long, in_toxic long"
    )
    toxic_excess = 2 * F.sum("in_toxic") - F.sum("in_any")
    doc_freq = F.sum("in_any")
    # In a large vocabulary an excess of two occurs by chance, so subtract it.
    weight = _NEW_TERM_WEIGHT * (toxic_excess - 2) / (doc_freq + _UNDECIDED_EXAMPLES)
    term_weights = counts.groupBy("term").agg(weight.alias("weight"))
    candidates = term_weights.filter(
        (F.col("weight") >= 0) & (F.length("term") <= _MAX_TERM_LENGTH)
    )
    return dict(candidates.orderBy(F.desc("weight"), "term").limit(max_terms).collect())


def _fit(prior: Lexicon, sample: pa.Table) -> Lexicon:
    """Fit the bias, a scale factor on the prior weights and per-term offsets by logistic regression.

    The shared scale factor lets rare terms benefit from the evidence for all terms. Fitting the
    terms jointly down-weights words that merely co-occur with toxic ones.
    """
    matches = sample["matches"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    row_indices = matches.value_parent_indices().to_numpy()
    terms, densities = matches.flatten().flatten()
    term_indices = pc.index_in(
        terms, pa.array(list(prior.weights), pa.string())
    ).to_numpy()
    densities = densities.to_numpy()

    initial_weights = np.array(list(prior.weights.values()), float)
    deltas, mean_square = np.zeros((2, len(initial_weights) + 2))
    for step in range(_FIT_STEPS):
        weights = (initial_weights * (1 + deltas[0]) + deltas[2:]).clip(min=0)
        bias = prior.bias + deltas[1]
        margins = bias + np.bincount(
            row_indices, weights[term_indices] * densities, len(sample)
        )
        errors = (1 + np.tanh(margins / 2)) / 2 - is_toxic
        term_gradients = np.bincount(
            term_indices, errors[row_indices] * densities, len(weights)
        )
        term_gradients = np.where(
            weights > 0, term_gradients, term_gradients.clip(max=0)
        )
        gradient = np.append(
            [term_gradients @ initial_weights, errors.sum()], term_gradients
        )
        gradient += deltas / _PRIOR_VARIANCE
        # Use RMSProp with learning rate decay, since term frequencies span orders of magnitude.
        mean_square = 0.9 * mean_square + 0.1 * gradient**2
        deltas -= (
            0.1 * (1 - step / _FIT_STEPS) * gradient / (np.sqrt(mean_square) + 1e-9)
        )
    fitted_weights = {
        term: w for term, w in zip(prior.weights, weights.round(2).tolist()) if w
    }
    return replace(prior, weights=fitted_weights, bias=round(float(bias), 2))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    prior: Lexicon = ENGLISH_LEXICON,
    max_terms: int = 20_000,
    max_examples: int = 100_000,
) -> Lexicon:
    """Extend and reweight a lexicon using `labels`, which has `doc_id` and `toxic` (0 or 1).

    Up to `max_terms` new words are selected by their counts in all labelled documents. Weights are
    then fitted on a hash-based sample of at most `max_examples` of those documents. Null or
    unmatched labels are ignored; a document with several labels is toxic if any of them is. If
    there are no labels, the prior is returned unchanged.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with workspace(docs.sparkSession) as folder:
        texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
        labelled, label_col = attach(
            texts, F.col("doc_id"), doc_labels, "inner", folder
        )
        examples = labelled.select(
            F.xxhash64("doc_id", "text").alias("draw"), "text", f"{label_col}.*"
        )
        weights = _candidate_terms(examples, max_terms) | dict(prior.weights)
        extended_lexicon = replace(prior, weights=weights)
        matched = score_toxicity(examples, extended_lexicon).select(
            "draw", "toxic", "matches"
        )
        return _fit(
            extended_lexicon, matched.orderBy("draw").limit(max_examples).toArrow()
        )
