"""Derive weak token-level labels from document-level labels.

A word or stem is treated as a toxic term if it is far more frequent in toxic documents than in clean ones and
the difference is statistically significant. Words count once per document and near-duplicates count as one
document, so repetitive or widely reposted texts do not get their harmless words labelled as toxic.
"""

import math

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, mix64
from tillbook.llm.word_features import NUM_HASH_BUCKETS, NUM_STEM_FEATURES, Tokens

# A toxic term must be at least this many times as frequent in toxic documents as in clean ones.
MIN_RATE_RATIO = 10
# Approximate number of terms that may be selected by chance.
FALSE_POSITIVE_RATE = 0.05
NUM_MINHASHES = 3


def label_toxic_tokens(batches: list[Tokens], is_toxic: np.ndarray) -> list[np.ndarray]:
    """Return a per-batch mask of toxic terms in toxic documents. `is_toxic` has one label per document across batches."""
    token_labels = [np.zeros(len(tokens.starts), bool) for tokens in batches]
    if is_toxic.all() or not is_toxic.any():
        return token_labels
    batch_offsets = lengths_to_offsets([len(tokens.bounds) - 1 for tokens in batches])[
        :-1
    ]
    doc_indices_by_batch = [
        offset + tokens.text_numbers
        for offset, tokens in zip(batch_offsets, batches, strict=True)
    ]
    keep_doc = _deduplication_mask(batches, is_toxic)

    stems, in_toxic_doc = [], []
    for tokens, doc_indices in zip(batches, doc_indices_by_batch, strict=True):
        _, first_indices = np.unique(
            doc_indices * NUM_HASH_BUCKETS + tokens.features[0], return_index=True
        )
        first_indices = first_indices[keep_doc[doc_indices[first_indices]]]
        stems.append(tokens.features[:NUM_STEM_FEATURES, first_indices])
        in_toxic_doc.append(is_toxic[doc_indices[first_indices]])

    # Back off from full words to shorter stems, excluding words already matched by a longer stem from each test.
    stems = np.concatenate(stems, axis=1)
    in_toxic_doc = np.concatenate(in_toxic_doc)
    for feature_index in range(NUM_STEM_FEATURES):
        toxic_stems = _select_significant_stems(stems[feature_index], in_toxic_doc)
        unmatched = ~np.isin(stems[feature_index], toxic_stems)
        stems = stems[:, unmatched]
        in_toxic_doc = in_toxic_doc[unmatched]
        for tokens, doc_indices, labels in zip(
            batches, doc_indices_by_batch, token_labels, strict=True
        ):
            labels |= (
                np.isin(tokens.features[feature_index], toxic_stems)
                & is_toxic[doc_indices]
                & ~tokens.gaps
            )
    return token_labels


def _deduplication_mask(batches: list[Tokens], is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of documents that share no word-trigram MinHash with an earlier document of the same label."""
    keep_doc = np.ones(len(is_toxic), bool)
    for seed in range(NUM_MINHASHES):
        minhashes = []
        for tokens in batches:
            word, *_, prev_word, next_word = tokens.features.astype(np.uint64)
            trigram_hashes = mix64(
                mix64(word * NUM_HASH_BUCKETS + prev_word + seed * NUM_HASH_BUCKETS**2)
                + next_word
            )
            minhashes.append(np.minimum.reduceat(trigram_hashes, tokens.bounds[:-1]))
        _, first_indices = np.unique(
            np.concatenate(minhashes) + is_toxic, return_index=True
        )
        keep_doc &= np.isin(np.arange(len(is_toxic)), first_indices)
    return keep_doc


def _select_significant_stems(
    stems: np.ndarray, in_toxic_doc: np.ndarray
) -> np.ndarray:
    """Select toxic stems with a log-likelihood ratio test (Dunning 1993), corrected for multiple comparisons."""
    candidates, inverse, counts = np.unique(
        stems, return_inverse=True, return_counts=True
    )
    toxic_counts = np.bincount(inverse[in_toxic_doc], minlength=len(candidates))
    toxic_total = int(in_toxic_doc.sum())
    clean_counts = counts - toxic_counts
    clean_total = len(stems) - toxic_total

    def log_likelihood(count: np.ndarray, total: int) -> np.ndarray:
        return sum(n * np.log(np.maximum(n, 1) / total) for n in (count, total - count))

    llr = (
        log_likelihood(toxic_counts, toxic_total)
        + log_likelihood(clean_counts, clean_total)
        - log_likelihood(counts, len(stems))
    )
    is_overrepresented = (
        toxic_counts * clean_total >= MIN_RATE_RATIO * clean_counts * toxic_total
    )
    return candidates[
        is_overrepresented
        & (llr > math.log(len(candidates) * NUM_STEM_FEATURES / FALSE_POSITIVE_RATE))
    ]
