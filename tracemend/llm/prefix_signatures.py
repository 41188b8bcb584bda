"""Prefix-filter signatures: any two sets that meet a Jaccard threshold share at least one.

Tokens are sorted in a global order, rarest first, so similar sets must overlap within a prefix.
Each rare token in the prefix is a signature on its own. Frequent tokens would generate too many
candidate pairs, so they are hashed into classes, and their signatures are the k-token combinations
within each class. Two sets can share k - 1 tokens per class without sharing a combination, so the
prefix is extended by that many tokens (Wang et al., "Local similarity search for unstructured
text", 2016).

The number of classes scales with the size of the smaller set in a pair, in power-of-two tiers. This
keeps the number of combinations proportional to the set size.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tracemend.llm.arrays import combine_hashes, concat_ranges

_TOKENS_PER_CLASS = 6


@dataclass(frozen=True)
class PrefixScheme:
    """A prefix-filter signature scheme for a Jaccard similarity threshold.

    Tokens with a document frequency of at most ``rare_documents`` are rare. All others are combined
    ``arity`` at a time.
    """

    threshold: Fraction
    rare_documents: int = 32
    arity: int = 2

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")

    def signatures(
        self, tokens: np.ndarray, frequency_levels: np.ndarray, set_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and the maximum size of a candidate first matched on each.

        The set has ``set_size`` tokens, and ``tokens`` holds the sorted hashes of those that also
        occur in other sets. Token i has a document frequency of at most ``2 ** frequency_levels[i]``.
        """
        tokens = tokens[np.argsort(frequency_levels, kind="stable")]
        num_rare = int(
            np.count_nonzero(frequency_levels <= math.log2(self.rare_documents))
        )
        min_overlap = math.ceil(self.threshold * set_size)
        rare_prefix_length = min(num_rare, len(tokens) - min_overlap + 1)
        parts = [
            (tokens[:rare_prefix_length], len(tokens) - np.arange(rare_prefix_length))
        ]
        if len(tokens) - num_rare >= min_overlap:
            tiers = range(min_overlap.bit_length() - 1, set_size.bit_length())
            parts += [
                self._combinations(tokens[num_rare:], min_overlap, tier)
                for tier in tiers
            ]
        signatures, max_overlaps = map(np.concatenate, zip(*parts))
        max_unions = (
            max_overlaps * self.threshold.denominator // self.threshold.numerator
        )
        return signatures, max_unions + max_overlaps - set_size

    def similar(self, overlap, union):
        """Check the Jaccard threshold with exact arithmetic. Accepts arrays or Spark columns."""
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _combinations(
        self, frequent_tokens: np.ndarray, min_overlap: int, tier: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the combination signatures of the extended prefix and the maximum overlap at each."""
        # Similar sets in this tier overlap enough that some class must contain a shared combination.
        tier_min_overlap = math.ceil(self.threshold * (1 << tier))
        arity = min(self.arity, tier_min_overlap)
        num_classes = max(1, tier_min_overlap // max(_TOKENS_PER_CLASS, arity))
        classes = (frequent_tokens % np.uint64(num_classes)).astype(np.int64)
        class_order = np.argsort(classes, kind="stable")
        rank_in_class = concat_ranges(0, np.bincount(classes))
        end_positions = np.flatnonzero(rank_in_class >= arity - 1)
        positions = end_positions[np.argsort(class_order[end_positions])][
            : len(frequent_tokens) - min_overlap + 1
        ]
        max_overlaps = len(frequent_tokens) - np.arange(len(positions))
        signatures = combine_hashes(frequent_tokens[class_order[positions]], tier)
        for _ in range(arity - 1):
            num_choices = rank_in_class[positions]
            positions = concat_ranges(positions - num_choices, num_choices)
            signatures = combine_hashes(
                np.repeat(signatures, num_choices),
                frequent_tokens[class_order[positions]],
            )
            max_overlaps = np.repeat(max_overlaps, num_choices)
        return signatures, max_overlaps
