"""Multi-label toxicity scoring with a chain of linear classifiers.

Categories are predicted in order, and each model uses the earlier probabilities as extra features.
During training these are out-of-fold predictions, which prevents label leakage: later models weight
them by how reliable they are on unseen documents rather than on the training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, element_at

from tabwright.functions.kernels import to_arrays
from tabwright.llm.corpus import select_texts, text_or_empty
from tabwright.llm.words import (
    LOW_BYTE_MASKS,
    NON_ALPHANUMERIC_BYTES,
    TokenizedTexts,
    slice_texts,
)

# Word prefixes of these lengths are terms alongside whole words, so weights generalise to other word forms.
STEM_BYTES = (4, 6)
# The separators after a word also form a term, capturing punctuation used for masking or emphasis.
SIGN_BYTES = 3
# Minimum word count for length normalisation, so that a single word cannot dominate a short text.
MIN_WORDS = 100


@dataclass(frozen=True)
class ClassifierChain:
    """One logistic model per category, with coefficients ``weights[c]`` for terms and ``links[c]`` for earlier categories."""

    categories: Sequence[str]
    terms: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    intercepts: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        rows, columns, values = compute_term_features(texts, self.terms)
        probabilities = np.zeros((len(texts), len(self.categories)))
        for i, (term_weights, chain_weights) in enumerate(
            zip(self.weights, self.links, strict=True)
        ):
            term_logits = np.bincount(rows, values * term_weights[columns], len(texts))
            probabilities[:, i] = logistic(
                self.intercepts[i] + term_logits + probabilities @ chain_weights
            )
        return probabilities


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return ``doc_id`` and, per category, ``CATEGORY_score`` and a flag for exceeding its threshold.

    Text that is null, empty or has no words scores 0 and is never flagged. Rows are scored
    independently, including those with null or duplicate ids. Other columns are ignored, and empty
    input produces empty output.
    """
    scored = select_texts(docs).select(
        "doc_id", _predict_probabilities(chain).alias("scores")
    )
    columns = []
    for i, category in enumerate(chain.categories):
        score = col("scores")[i]
        columns += [
            score.alias(f"{category}_score"),
            (score > float(chain.thresholds[i])).alias(category),
        ]
    return scored.select("doc_id", *columns)


def drop_toxic(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Drop rows flagged by the chain's last category. Preserves all columns and requires no shuffle."""
    return docs.where(
        element_at(_predict_probabilities(chain), -1) <= float(chain.thresholds[-1])
    )


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of terms with one row per word, and the word count of each text."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), NON_ALPHANUMERIC_BYTES)
    prefixes = words.heads()
    # Pack each short term as its raw bytes, with its length in the most significant byte.
    sources = [
        (words.signs(), SIGN_BYTES),
        *((prefixes, length) for length in STEM_BYTES),
    ]
    short_terms = [
        source & LOW_BYTE_MASKS[length] | np.uint64(length << 56)
        for source, length in sources
    ]
    return np.column_stack([words.hashes(), *short_terms]).view(np.int64), words.counts


def compute_term_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as sorted ``text index, vocabulary index, value`` arrays.

    Each value is the square root of the term's count per 100 words.
    """
    terms, word_counts = terms_of(texts)
    columns = pd.Index(vocabulary).get_indexer(terms.ravel())
    matched = np.flatnonzero(columns >= 0)
    rows = np.searchsorted(
        np.cumsum(word_counts), matched // terms.shape[1], side="right"
    )
    flat_indices, term_counts = np.unique(
        rows * len(vocabulary) + columns[matched], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, max(len(vocabulary), 1))
    return (
        rows,
        columns,
        np.sqrt(term_counts * MIN_WORDS / np.maximum(word_counts[rows], MIN_WORDS)),
    )


def logistic(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _predict_probabilities(chain: ClassifierChain) -> Column:
    @arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [chain.predict(batch) for batch in slice_texts(texts)]
        has_words = pc.match_substring_regex(texts, r"[0-9A-Za-z[:^ascii:]]").to_numpy(
            zero_copy_only=False
        )
        return to_arrays(np.concatenate(predictions) * has_words[:, None])

    return predict(text_or_empty())
