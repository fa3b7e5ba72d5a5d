"""Encode batches of text using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cupel.llm.batches import to_binary_array, buffers

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 48
_PIECES_PER_CALL = 4096

# UTF-8 lead bytes of all non-ASCII whitespace: C2 for two-byte characters, and E1 to E3 for three-byte characters.
_SHORT_SPACE_LEAD = 0xC2
_LONG_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


class Encoder:
    """Produces the same ids as tokenizing whole texts, without added special tokens, truncation or padding.

    Byte-level BPE never merges a space with the preceding word. Texts are therefore split at those spaces, and only
    uncached pieces are passed to the tokenizer, which is several times faster. Other tokenizers receive each text
    unsplit.
    """

    def __init__(self, tokenizer_json: str, end_id: int, special_tokens_as_text: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._cuts_at_spaces = _cuts_at_spaces(json.loads(tokenizer_json))
        self._cache: dict[bytes, bytes] = {}
        self._end_id = end_id
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype(np.uint16 if max_token_id < 2**16 else np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and each text's end offset."""
        data, offsets = buffers(texts)
        splits = (
            np.sort(np.concatenate([offsets, _find_spaces_after_words(data)]))
            if self._cuts_at_spaces
            else offsets
        )
        pieces = to_binary_array(data, splits).dictionary_encode()
        encoded = pa.array(
            self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, id_offsets = buffers(encoded.take(pieces.indices))
        ends = id_offsets[np.searchsorted(splits, offsets[1:])] // self.dtype.itemsize
        return np.insert(ids.view(self.dtype), ends, self._end_id), ends + np.arange(
            1, len(ends) + 1
        )

    def _ids_of(self, pieces: np.ndarray) -> list[bytes]:
        encoded = list(map(self._cache.get, pieces))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            indices = cache_misses[start : start + _PIECES_PER_CALL]
            texts = [piece.decode(errors="replace") for piece in pieces[indices]]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            for index, encoding in zip(indices, encodings, strict=True):
                encoded[index] = array(self.dtype.char, encoding.ids).tobytes()
            if len(self._cache) < _MAX_CACHED_PIECES:
                self._cache.update(
                    (pieces[i], encoded[i])
                    for i in indices
                    if len(pieces[i]) <= _MAX_CACHED_PIECE_LENGTH
                )
        return encoded


@lru_cache(maxsize=1)
def shared_encoder(
    tokenizer_json: str, end_id: int, special_tokens_as_text: bool
) -> Encoder:
    """Return the per-process encoder, so that its cache is reused across tasks."""
    return Encoder(tokenizer_json, end_id, special_tokens_as_text)


def _cuts_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            " " in token["content"] or token["rstrip"] for token in added_tokens
        )
    )


def _find_spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces that are guaranteed to follow a non-whitespace character."""
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    prev_bytes = data[spaces - 1]
    follows_word = prev_bytes > ord(" ")
    multibyte = np.flatnonzero(prev_bytes >= 0x80)
    follows_word[multibyte] = (
        data[spaces[multibyte] - 2] != _SHORT_SPACE_LEAD
    ) & ~np.isin(data[spaces[multibyte] - 3], _LONG_SPACE_LEADS)
    return spaces[follows_word]
