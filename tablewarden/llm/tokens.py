"""Encode Arrow text columns as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tablewarden.llm.documents import chunk_ranges_by_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The dtype of token ids in binary output columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_ENTRIES = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40

# The library uses about 100 bytes of memory per input byte in a single call.
_BYTES_PER_CALL = 1 << 16


class Encoder:
    """Encodes texts inside Spark tasks. ``path`` is the tokenizer file, by default under ``TOKENIZER_DIR``.

    Only the driver needs the file. Special token strings in the input are encoded as ordinary text.

    A byte-level BPE never merges across words, so with such a tokenizer each distinct word is encoded once and every
    worker keeps a bounded cache of the results. The ids are identical to those from encoding each text whole, which is
    the fallback for any other kind of tokenizer.
    """

    def __init__(self, spark: SparkSession, end_id: int, path: str | None = None):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2") if max_token_id < 1 << 16 else TOKEN_ID_DTYPE
        self._end_id = end_id
        self._by_word = _encodes_words_independently(json.loads(definition))
        # Workers reuse broadcast values across tasks, so this dict also serves as a per-worker cache.
        self._worker = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts``, with the end id after each text, and ``len(texts) + 1`` offsets."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = (
            _find_word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        encoded, encoded_offsets = flatten_to_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        token_offsets = (
            encoded_offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.dtype.itemsize
        )
        return np.insert(
            encoded.view(self.dtype), token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words``, using the worker's cache where possible."""
        worker_state = self._worker.value
        cached_words, cached_ids = worker_state.get("remembered") or (
            words[:0],
            pa.array([], pa.binary()),
        )
        match_indices = pc.index_in(cached_words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        byte_lengths = pc.binary_length(new_words).to_numpy()
        encoded_chunks = (
            self._encode_apart(new_words[start:stop])
            for start, stop in chunk_ranges_by_size(byte_lengths, _BYTES_PER_CALL)
        )
        new_ids = pa.concat_arrays([cached_ids[:0], *encoded_chunks])
        if len(cached_words) < _MAX_CACHE_ENTRIES:
            is_cacheable = byte_lengths <= _MAX_CACHED_WORD_LENGTH
            cache_updates = ((cached_words, new_words), (cached_ids, new_ids))
            worker_state["remembered"] = [
                pa.concat_arrays([cached, new.filter(is_cacheable)])
                for cached, new in cache_updates
            ]
        unordered_ids = pa.concat_arrays(
            [cached_ids.filter(match_indices.is_valid()), new_ids]
        )
        return unordered_ids.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer().encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary_array(np.array(encoding.ids, self.dtype), offsets)

    def _tokenizer(self) -> Tokenizer:
        worker_state = self._worker.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = tokenizer = Tokenizer.from_str(
                worker_state["definition"]
            )
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
        return worker_state["tokenizer"]


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array that contains no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``values`` between consecutive ``offsets`` as a zero-copy binary array."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def _encodes_words_independently(definition: dict[str, Any]) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and all(token["special"] for token in definition["added_tokens"])
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 offsets at which the byte-level pre-tokenizer always splits, regardless of context.

    These lie before a space or newline that follows a non-whitespace character, and between an ASCII letter
    and an ASCII punctuation mark or digit. No character with a lead byte from C3 to DF is whitespace.
    """
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct_or_digit = (data > 0x20) & (data < ord("A"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_non_space[:-1] & is_space[1:] | is_letter[:-1] & is_punct_or_digit[1:]
    )
    return is_boundary
