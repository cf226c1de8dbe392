"""Text tokenization with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tallybridge.llm.texts import (
    TextBuffer,
    to_binary_array,
    counts_to_offsets,
    to_list_array,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CHUNK = 256
_ENCODE_BATCH_SIZE = 16
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
# Whether a byte can be the last byte of a UTF-8 whitespace character.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)


def resolve_tokenizer_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise the path of ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if not path and not os.environ.get(TOKENIZER_DIR_ENV_VAR):
        raise ValueError(
            f"Pass the tokenizer's path, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {default_name}"
        )
    return path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)


def read_tokenizer(path: str | None = None) -> str:
    """The JSON definition of a ``tokenizers`` tokenizer, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    return Path(resolve_tokenizer_path(path, "byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    In byte-level BPE, no token spans a non-whitespace character and a following space, or a letter and
    a following period or comma. Texts can therefore be split at those boundaries and token ids cached
    per word. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. Nulls are treated as empty."""
        if not self._goes_by_word:
            token_ids = _encode_in_batches(self.tokenizer, column.fill_null(""))
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy().astype(
                np.int64
            )
        texts = TextBuffer(column)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        space_idx = np.flatnonzero(texts.data == ord(" "))
        is_boundary[space_idx] = ~_IS_WHITESPACE_LAST_BYTE[texts.data[space_idx - 1]]
        punctuation_idx = np.flatnonzero(
            (texts.data == ord(".")) | (texts.data == ord(","))
        )
        is_boundary[punctuation_idx] = _IS_LETTER[texts.data[punctuation_idx - 1]]
        is_boundary[texts.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(texts.data, word_offsets).dictionary_encode()
        token_ids = self._of_words(words.dictionary).take(words.indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, texts.bounds)
        ].astype(np.int64)

    @cached_property
    def _goes_by_word(self) -> bool:
        model = self.tokenizer.model
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(self.tokenizer.token_to_id, pre_tokenizer.alphabet())
            and not any(
                token.lstrip or token.rstrip or set(" .,") & set(token.content)
                for token in added_tokens
            )
            and not any(token.content.isalpha() for token in added_tokens)
        )

    @cached_property
    def _merger(self) -> Tokenizer:
        """The same BPE model without the expensive pre-tokenization regex, which never splits alphabetic words."""
        bpe_tokenizer = Tokenizer(self.tokenizer.model)
        bpe_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        return bpe_tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. The vocabulary represents each byte as one character."""
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(
            np.int64
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Build the hash table from the slice's words, since there are fewer of them than cached words.
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, self._learn(new_words)])
        return self._ids.take(cache_idx)

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks, then map the token ids back to words by byte offset."""
        is_alpha = pc.match_substring_regex(words, "^ ?[A-Za-z]+$").to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(~is_alpha, kind="stable")
        n_alpha = np.count_nonzero(is_alpha)
        words = words.take(order)
        encoded = _encode_in_batches(
            self._merger, _join_with_spaces(words[:n_alpha])
        ), _encode_in_batches(
            self.tokenizer, _concat_at_token_boundaries(words[n_alpha:])
        )
        token_ids = pa.concat_arrays([id_lists.values for id_lists in encoded])
        byte_offsets = counts_to_offsets(
            self._token_bytes[token_ids.to_numpy()]
        ), counts_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(token_ids, np.searchsorted(*byte_offsets)).take(
            np.argsort(order)
        )


def _join_with_spaces(words: pa.Array) -> pa.Array:
    """Convert alphabetic words to their byte-level form and join them into space-separated chunks."""
    byte_level_words = pc.replace_substring(
        words.cast(pa.string()), " ", _BYTE_LEVEL_SPACE
    )
    return pc.binary_join(
        to_list_array(
            byte_level_words,
            np.append(np.arange(0, len(words), _WORDS_PER_CHUNK), len(words)),
        ),
        " ",
    )


def _concat_at_token_boundaries(words: pa.Array) -> pa.Array:
    """Concatenate words into chunks, joining them only where the tokenizer would split them again."""
    buffer = TextBuffer(words)
    starts = buffer.bounds[:-1]
    can_join = (buffer.data[starts] == ord(" ")) & ~_IS_WHITESPACE_LAST_BYTE[
        buffer.data[starts - 1]
    ]
    can_join[::_WORDS_PER_CHUNK] = False
    return to_binary_array(
        buffer.data, np.append(starts[~can_join], buffer.bounds[-1])
    ).cast(pa.string())


def _encode_in_batches(tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
    """Encode strings in small batches, because the tokenizer uses about 100 bytes of memory per output token."""
    texts = strings.to_pylist()
    token_ids = [pa.array([], _TOKEN_IDS_TYPE)]
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        encodings = tokenizer.encode_batch_fast(
            texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
        )
        token_ids.append(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(token_ids)
