"""TF-IDF vectorization of full texts using hashed character n-grams."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.llm.arrays import lengths_to_offsets, slice_batches
from tracemend.llm.documents import text_or_empty

MAX_NGRAM_LENGTH = 3
HASH_BITS = 18

# Small enough to fit in the CPU cache, and to pack a row index and a hash into 32 bits.
_SLICE_BYTES = 64 << 10
_STRETCH_CHARACTERS = 1 << 20
_MULTIPLIER = np.uint32(0x9E3779B1)
_PADDING = " " * (MAX_NGRAM_LENGTH - 1)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class TfIdf:
    """A fitted TF-IDF model.

    ``columns`` maps each hash to its index in ``idf``. Unseen hashes share the last index.
    """

    columns: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, count: int) -> "TfIdf":
        """Fit IDF weights for up to 2**18 hashes. ``count`` is the total number of documents."""
        doc_freqs = (
            docs.select(text_or_empty())
            .mapInArrow(_count_documents, "hash bigint, documents bigint")
            .groupBy("hash")
            .agg(F.sum("documents").alias("documents"))
            .toArrow()
            .sort_by("hash")
        )
        columns = np.full(1 << HASH_BITS, len(doc_freqs), np.int32)
        columns[doc_freqs["hash"].to_numpy()] = np.arange(len(doc_freqs))
        idf = 1 + np.log((1 + count) / (1 + doc_freqs["documents"].to_numpy()))
        return cls(columns, np.append(idf, 0).astype(np.float32))

    def transform(self, texts: Sequence[str]) -> SparseRows:
        """Return an L2-normalized TF-IDF row for each text, using sublinear term frequency."""
        term_freqs = count_ngrams(texts)
        columns = self.columns[term_freqs.columns]
        values = (1 + np.log(term_freqs.values, dtype=np.float32)) * self.idf[columns]
        norms = np.sqrt(np.bincount(term_freqs.rows, values * values))
        return SparseRows(
            term_freqs.rows, columns, values / np.maximum(norms, 1)[term_freqs.rows]
        )


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[list[str]]:
    """Yield the ``text`` column as lists sized for ``count_ngrams``."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        yield [
            text.decode(errors="replace")
            for text in batch["text"].cast("binary").to_pylist()
        ]


def count_ngrams(texts: Sequence[str]) -> SparseRows:
    """Count the hashed 1- to 3-grams of each text after lowercasing and padding.

    Very long texts are processed in chunks to limit memory overhead.
    """
    padded = [_PADDING + text.lower() for text in texts]
    joined = "".join([*padded, _PADDING])
    offsets = lengths_to_offsets(list(map(len, padded)))
    chunk_counts = (
        _count_chunk(joined, np.clip(offsets, start, start + _STRETCH_CHARACTERS))
        for start in range(0, offsets[-1], _STRETCH_CHARACTERS)
    )
    keys, counts = reduce(_merge_counts, chunk_counts)
    keys = keys.astype(np.int64)
    return SparseRows(keys >> HASH_BITS, keys & ((1 << HASH_BITS) - 1), counts)


def _count_chunk(joined: str, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start within the offset range, keyed by row index and hash."""
    chunk = joined[offsets[0] : offsets[-1] + len(_PADDING)]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    row_bits = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint32) << HASH_BITS, np.diff(offsets)
    )
    keys = np.empty((MAX_NGRAM_LENGTH, len(row_bits)), np.uint32)
    state = np.ones(len(row_bits), np.uint32)
    for i in range(MAX_NGRAM_LENGTH):
        state = (
            (state ^ (state >> 15)) + code_points[i : i + len(row_bits)]
        ) * _MULTIPLIER
        keys[i] = row_bits | (state >> (32 - HASH_BITS))
    return np.unique(keys, return_counts=True)


def _merge_counts(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(1 << HASH_BITS, np.int64)
    for texts in text_slices(batches):
        np.add.at(doc_freqs, count_ngrams(texts).columns, 1)
    hashes = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"hash": hashes, "documents": doc_freqs[hashes]})
