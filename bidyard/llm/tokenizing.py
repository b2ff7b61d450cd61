"""Run a tokenizer once per distinct word instead of once per occurrence, with the same result."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bidyard.errors import MissingInputError, ModelError
from bidyard.llm.ragged import (
    lengths_to_offsets,
    hash_distinct,
    to_list_array,
    split_words,
    flatten_list_array,
)

TOKENIZER_DIR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Cache size limit, enough for about two million words per worker.
_REMEMBERED_BYTES = 64 * 2**20
_WORDS_PER_CALL = 500
_PROBE = "Two  words,\nand 12 more. "


def default_tokenizer() -> str:
    """Return the path of the default tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR not in os.environ:
        raise MissingInputError(
            f"Name a tokenizer file, or set {TOKENIZER_DIR} to the folder of {DEFAULT_TOKENIZER}."
        )
    return os.path.join(os.environ[TOKENIZER_DIR], DEFAULT_TOKENIZER)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer broadcast to the tasks of one job. Each worker reuses its instance and word cache across tasks."""

    _shared: Broadcast

    def get(self) -> WordwiseTokenizer:
        """Return this worker's tokenizer, creating it on first use."""
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = WordwiseTokenizer(worker_state["definition"])
        return worker_state["tokenizer"]


def share_tokenizer(spark: SparkSession, path: str) -> SharedTokenizer:
    """Validate the ``tokenizers`` file at the local ``path`` and broadcast it to the executors."""
    if not os.path.isfile(path):
        raise MissingInputError(f"Cannot find a tokenizer at {path}.")
    definition = Path(path).read_text(encoding="utf-8")
    if not WordwiseTokenizer(definition).is_wordwise():
        raise ModelError(f"The tokens of {path} reach across words.")
    return SharedTokenizer(spark.sparkContext.broadcast({"definition": definition}))


class WordwiseTokenizer:
    """A caching wrapper that applies a ``tokenizers`` tokenizer without truncation, padding or added special tokens.

    Special token strings that appear in a text are encoded as special tokens, matching the library's default.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = {
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        added_tokens_regex = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_tokens_regex or '(?!)'})")
        encodes_whitespace = bool(
            self._tokenizer.encode(" \n", add_special_tokens=False).ids
        )
        self._split = _split_before_spaces if encodes_whitespace else split_words
        self._ids = _WordCache(self._encode_words, pa.uint32())
        self._pre_tokens = _WordCache(self._pre_tokenize_words, pa.string())

    def is_wordwise(self) -> bool:
        """Check that there is a pre-tokenizer and that a sample text encodes to the same ids word by word as in full."""
        expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        return self._tokenizer.pre_tokenizer is not None and self.ids(
            pa.array([_PROBE])
        ).to_pylist() == [expected_ids]

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._ids.expand(*self._split(texts))

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each text: the normalised strings that the model tokenizes independently."""
        return self._pre_tokens.expand(*self._split(texts))

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of subword tokens that the model produces for a pre-token."""
        return (
            1
            if pre_token in self._added
            else len(self._tokenizer.model.tokenize(pre_token))
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return to_list_array(np.array(ids, "<u4"), lengths_to_offsets(lengths))

    def _pre_tokenize_words(self, words: list[str]) -> pa.ListArray:
        normalize = (
            self._tokenizer.normalizer.normalize_str
            if self._tokenizer.normalizer
            else str
        )
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str

        def pre_tokenize_word(word: str) -> list[str]:
            pre_tokens = []
            for part in self._added_pattern.split(word):
                pre_tokens += (
                    [part]
                    if part in self._added
                    else [pre_token for pre_token, _ in pre_tokenize(normalize(part))]
                )
            return pre_tokens

        return pa.array(
            map(pre_tokenize_word, words), pa.list_(pa.string()), size=len(words)
        )


class _WordCache:
    """Caches the list computed for each word. The whole cache is cleared when it exceeds its size limit."""

    def __init__(
        self, compute: Callable[[list[str]], pa.ListArray], item_type: pa.DataType
    ):
        self._compute = compute
        self._item_type = item_type
        self._forget()

    def expand(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Look up the list for each word and concatenate the lists within each row."""
        if self._words.nbytes + self._lists.nbytes > _REMEMBERED_BYTES:
            self._forget()
        encoded = words.cast(pa.string()).dictionary_encode()
        cache_idx = self._remember(encoded.dictionary)
        # Growing the cache frees its old arrays, whose memory Arrow's allocator would otherwise retain.
        pa.default_memory_pool().release_unused()
        items, word_offsets = flatten_list_array(
            self._lists.take(cache_idx).take(encoded.indices)
        )
        return to_list_array(items, word_offsets[offsets])

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, inserting any misses. Words are looked up by hash and verified by value."""
        hashes = hash_distinct(distinct_words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        words = distinct_words.take(order)
        slots = np.searchsorted(self._hashes, hashes)
        cache_idx = self._places[slots]
        is_new = (
            pc.not_equal(self._words.take(cache_idx), words)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        new_words = words.filter(is_new)
        new_lists = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
        cache_idx[is_new] = len(self._words) + np.arange(len(new_words))
        self._words, self._lists = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._lists, new_lists])
        self._hashes = np.insert(self._hashes, slots[is_new], hashes[is_new])
        self._places = np.insert(self._places, slots[is_new], cache_idx[is_new])
        return cache_idx[np.argsort(order)]

    def _forget(self) -> None:
        """Reset the cache to a sentinel that matches no word and has the maximum hash, so lookups stay in bounds."""
        self._words, self._lists = pa.nulls(1, pa.string()), pa.array(
            [[]], pa.list_(self._item_type)
        )
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, preserving leading whitespace for tokenizers that encode it."""
    words = [re.split(r"(?<=\S)(?= )", text) for text in texts.to_pylist()]
    return flatten_list_array(pa.array(words, pa.list_(pa.string())))
