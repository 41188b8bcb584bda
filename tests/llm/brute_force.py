"""Brute-force reference implementations of the corpus operators, over lists of (doc_id, text)."""

import re
import string
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations
from math import inf

_SPACE = " \t\n\v\f\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(f"[^{_SPACE}]+", text or "")


def digest(text):
    return sha256(text.encode()).hexdigest()


def min_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def sliding_windows(sequence, length):
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def exact_copies(docs):
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for each document."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(f"[{_SPACE}]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min_id(ids), len(ids), index == ids.index(min_id(ids)), digest(text))
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    ]


def without_repeated_passages(docs, window_size):
    """Return (doc_id, retained words, n_words, n_removed) for each document."""
    first_doc_ids = {}
    for doc_id, text in docs:
        for ngram in sliding_windows(words(text), window_size):
            first_doc_ids[ngram] = min(
                first_doc_ids.get(ngram, inf), inf if doc_id is None else doc_id
            )
    result = []
    for doc_id, text in docs:
        doc_words, removed = words(text), set()
        for start, ngram in enumerate(sliding_windows(doc_words, window_size)):
            if first_doc_ids[ngram] < (inf if doc_id is None else doc_id):
                removed.update(range(start, start + window_size))
        cleaned_text = " ".join(
            word for index, word in enumerate(doc_words) if index not in removed
        )
        result.append((doc_id, cleaned_text, len(doc_words), len(removed)))
    return result


def remove_common_lines(docs, min_documents):
    """Return (doc_id, retained text, n_lines, n_dropped) for each document."""

    def normalize(line):
        return line.strip(_SPACE).translate(_LOWER)

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in docs]
    doc_counts = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) - {""}
    )
    result = []
    for doc_id, lines in doc_lines:
        kept_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


def shingles(text, shingle_words):
    tokens = words((text or "").translate(_LOWER))
    return (
        set(sliding_windows(tokens, min(shingle_words, len(tokens))))
        if tokens
        else set()
    )


def near_duplicates(docs, threshold=Fraction(3, 4), shingle_words=5):
    """Return (doc_id, n_shingles, component_id, component_size) for each document."""
    shingle_sets = [shingles(text, shingle_words) for _, text in docs]
    components = [{index} for index in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for index in (merged := components[a] | components[b]):
                components[index] = merged
    return [
        (
            doc_id,
            len(shingle_set),
            min_id(docs[index][0] for index in component),
            len(component),
        )
        for (doc_id, _), shingle_set, component in zip(docs, shingle_sets, components)
    ]


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def mix_targets(sizes, weights, budget_fraction, max_epochs):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets = {}
    budget = budget_fraction * sum(sizes.values())
    remaining = {source for source in sizes if weights[source] > 0}
    while remaining:
        scale = budget / sum(weights[source] for source in remaining)
        capped = {
            name
            for name in remaining
            if scale * weights[name] > max_epochs * sizes[name]
        }
        for source in capped or set(remaining):
            targets[source] = min(scale * weights[source], max_epochs * sizes[source])
            budget -= targets[source]
            remaining.remove(source)
    return {source: targets.get(source, 0) for source in sizes}
