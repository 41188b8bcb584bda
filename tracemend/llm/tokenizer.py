"""Split texts into pre-tokens, the units that a tokenizer encodes independently of each other.

A text's token ids are the concatenated ids of its pre-tokens. Text is repetitive enough that
encoding each distinct pre-token once is many times faster than encoding the full texts.
"""

import os
import re
import string
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tracemend.llm.arrays import to_binary_array, raw_bytes, release_free_memory
from tracemend.llm.words import is_space
from tracemend.shipping import ship_package

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_CACHE_BYTES = 2 << 20
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD = re.compile(f"[{_LATIN_LETTERS}]+")
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Punctuation that ends a word. Excludes the apostrophe and characters used in special tokens.
_IS_PUNCTUATION = np.isin(
    np.arange(256), list(set(string.punctuation.encode()) - set(b"'<|>[]_"))
)
_VALIDATION_TEXT = (
    "It's 42 Émigrés,  they've\tSAID...\n\n naïve é ΣΑΣ  x 日本語! a.b(c) end \r\n"
)


def resolve_tokenizer_path(
    name: str = "word_bpe_49k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate a ``tokenizers`` JSON file and broadcast it for executors to ``load``."""
    definition = Path(path).read_text(encoding="utf-8")
    PreTokenizer(definition)
    release_free_memory()
    ship_package(spark)
    return spark.sparkContext.broadcast(definition)


class PreTokenizer:
    """A tokenizer that splits on whitespace and between letters and punctuation.

    Whitespace is either dropped (word-level vocabularies) or attached to the next word (byte-level
    vocabularies). The behaviour is detected from sample text; other tokenizers raise ValueError.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._spelling = {ord(letter): self._spell(letter) for letter in _LATIN_LETTERS}
        self._recent = pa.record_batch(
            [pa.array([], pa.binary())] * 2, ["pre_token", "ids"]
        )
        self._drops_space = not self._whole(" \n")
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        sample_text = "x".join([_VALIDATION_TEXT, *added_tokens])
        pre_tokens, _ = self.cut(pa.array([sample_text]))
        if b"".join(map(self.encode, pre_tokens.to_pylist())) != self._whole(
            sample_text
        ):
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a flat, dictionary-encoded array of pre-tokens and each text's offsets into it."""
        data, text_bounds = raw_bytes(texts)
        space_mask = is_space(data)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
        if self._drops_space:
            is_start[1:] |= space_mask
            text_bounds = text_bounds - np.searchsorted(
                np.flatnonzero(space_mask), text_bounds
            )
            data = data[~space_mask]
            is_start = is_start[np.append(~space_mask, True)]
        else:
            is_start[1:-1] |= space_mask[1:] & (data[:-1] > 0x20) & (data[:-1] < 0x80)
        is_start[text_bounds] = True
        offsets = np.flatnonzero(is_start)
        return to_binary_array(data, offsets).dictionary_encode(), np.searchsorted(
            offsets, text_bounds
        )

    def encode(self, pre_token: bytes) -> bytes:
        """Return a pre-token's token ids, packed as unsigned 32-bit integers."""
        text = pre_token.decode(errors="replace")
        if not _LATIN_WORD.fullmatch(text):
            return self._whole(text)
        # Fast path: normalization and pre-tokenization dominate the runtime, and for Latin letters
        # they reduce to a per-character mapping.
        tokens = self._library.model.tokenize(text.translate(self._spelling))
        return array("I", [token.id for token in tokens]).tobytes()

    def encode_all(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token, using an LRU cache of a few megabytes."""
        cache_idx = pc.index_in(pre_tokens, self._recent["pre_token"])
        misses = pre_tokens.filter(cache_idx.is_null()).to_numpy(zero_copy_only=False)
        new_ids = pa.array(map(self.encode, misses), pa.binary())
        ids = pc.replace_with_mask(
            self._recent["ids"].take(cache_idx), cache_idx.is_null(), new_ids
        )
        is_unused = np.bincount(cache_idx.drop_null(), minlength=len(self._recent)) == 0
        latest_entries = pa.record_batch([pre_tokens, ids], schema=self._recent.schema)
        cache = pa.concat_batches([latest_entries, self._recent.filter(is_unused)])
        _, byte_offsets = raw_bytes(cache["pre_token"])
        self._recent = cache[: np.searchsorted(byte_offsets, _CACHE_BYTES)]
        return ids

    def _whole(self, text: str) -> bytes:
        return array(
            "I", self._library.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _spell(self, letter: str) -> str:
        """Normalize and pre-tokenize a letter to get its representation in the vocabulary."""
        if self._library.normalizer is not None:
            letter = self._library.normalizer.normalize_str(letter)
        if self._library.pre_tokenizer is None:
            return letter
        return "".join(
            part for part, _ in self._library.pre_tokenizer.pre_tokenize_str(letter)
        )


@lru_cache(maxsize=1)
def load(definition: str) -> PreTokenizer:
    """Load the tokenizer, cached per Python worker because Spark reuses workers across tasks."""
    return PreTokenizer(definition)
