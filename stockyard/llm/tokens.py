"""A byte-pair encoding (BPE) tokenizer for Spark tasks, loaded from a pretrained token ranks file."""

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that matches the ranks files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_RUN_CHARS = 1024
# Matches a word and its leading whitespace. Tokens never span two matches, so they can be cached per word.
# The separators 0x1C-0x1F are special-cased because only Python treats them as whitespace.
_WORD_PATTERN = re.compile(
    rf"[^\S\x1c-\x1f]{{0,{_MAX_RUN_CHARS}}}+[\S\x1c-\x1f]{{1,{_MAX_RUN_CHARS}}}|[^\S\x1c-\x1f]{{1,{_MAX_RUN_CHARS}}}"
)
_WORD_CACHE_SIZE = 250_000
_TEXT_BATCH_SIZE = 5000


class Tokenizer:
    """Loads and broadcasts a fixed vocabulary from the ranks file at `path`, by default under TOKENIZER_DIR.

    Special tokens use the ids after the vocabulary and are never produced from text. Unbroken runs of over 1,024
    characters are encoded in chunks of that length, which keeps encoding time linear and decodes to the same text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        ranks_data = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        ).read_bytes()
        vocab_size = 1 + max(
            int(rank) for _, rank in map(bytes.split, ranks_data.splitlines())
        )
        self.end_of_text, self.turn_start, self.turn_end = range(
            vocab_size, vocab_size + 3
        )
        self._shared = spark.sparkContext.broadcast({"listing": ranks_data})

    @property
    def encoding(self) -> tiktoken.Encoding:
        """The encoding, built lazily once per process so a driver that only plans queries never loads its tables."""
        cache = self._shared.value
        if "encoding" not in cache:
            pairs = map(bytes.split, cache["listing"].splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
            encoding = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            cache["encoding"] = encoding
        return cache["encoding"]

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes text to token ids, using its own LRU cache of words."""
        encode_word = lru_cache(_WORD_CACHE_SIZE)(self.encoding.encode_ordinary)
        return lambda text: list(
            chain.from_iterable(map(encode_word, _WORD_PATTERN.findall(text)))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, encoding each distinct word once. Texts must be non-null."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        text_offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = data[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]

        # A space adjacent to a visible ASCII character always starts a token.
        byte_values = np.frombuffer(data, np.uint8)
        is_visible = (byte_values > 32) & (byte_values < 127)
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        is_boundary[1:-2] = (byte_values[1:-1] == 32) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data
        ).dictionary_encode()

        encode = self.encoding.encode_ordinary
        encode_chunked = self.encoder()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        token_counts = np.array(
            [
                len(
                    encode(word)
                    if len(word) <= _MAX_RUN_CHARS
                    else encode_chunked(word)
                )
                for word in distinct_words
            ],
            np.int64,
        )
        return np.diff(
            np.r_[0, token_counts[words.indices.to_numpy()].cumsum()][
                np.searchsorted(word_offsets, text_offsets)
            ]
        )

    def count_column(self, texts: Column) -> Column:
        """Return the token counts for a column of valid, non-null texts."""

        @F.arrow_udf("bigint")
        def count_tokens(batch: pa.Array) -> pa.Array:
            chunks = [
                self.count(batch.slice(offset, _TEXT_BATCH_SIZE))
                for offset in range(0, len(batch), _TEXT_BATCH_SIZE)
            ]
            return pa.chunked_array(chunks, pa.int64()).combine_chunks()

        return count_tokens(texts)
