"""Batch encoding of texts into token IDs using a `tokenizers` file.

Byte-level BPE never merges across the start of a word, and words recur throughout a corpus. Texts are therefore
split into words, and only words missing from a per-process cache are tokenized. The IDs are identical to those
from encoding the whole text.
"""

from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from metercast.llm.batches import counts_to_offsets

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 40 * 1024**2
WORDS_PER_TEXT, TEXTS_PER_CALL = 100, 200
SPACE, LINE_FEED, COMMA, FULL_STOP = b" \n,."
IS_SMALL_LETTER = np.isin(np.arange(256), range(ord("a"), ord("z") + 1))
# Possible leading bytes of a whitespace character in UTF-8.
BLANK_BEGINNINGS = (*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class TokenIds(NamedTuple):
    """Concatenated token IDs for a batch of texts, with the token count of each text."""

    ids: np.ndarray
    counts: np.ndarray


class Encoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, untruncated. Null texts yield no IDs."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._goes_by_word = _is_plain_byte_level(tokenizer)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._begins_word = ~np.isin(
            np.arange(256),
            [*BLANK_BEGINNINGS, *(content[0] for content in added_tokens.values())],
        )
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._remembered = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> TokenIds:
        texts = texts.fill_null("")
        if not self._goes_by_word:
            return self._by_tokenizer(texts)
        content, text_offsets = _bytes_and_offsets(texts)
        word_offsets = self._word_borders(content, text_offsets)
        words = _split_at_offsets(content, word_offsets).dictionary_encode()
        ids, id_offsets = _bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return TokenIds(
            ids.view(ID_TYPE),
            np.diff(id_offsets[np.searchsorted(word_offsets, text_offsets)])
            // ID_TYPE.itemsize,
        )

    def _by_tokenizer(self, texts: pa.Array) -> TokenIds:
        batches = batched(
            texts.cast(pa.large_string()).to_numpy(zero_copy_only=False), TEXTS_PER_CALL
        )
        encoded = (
            self._tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batches
        )
        id_lists = pa.concat_arrays(
            [
                pa.array([encoding.ids for encoding in batch], pa.list_(pa.uint32()))
                for batch in encoded
            ]
        )
        return TokenIds(
            id_lists.flatten().to_numpy(),
            id_lists.value_lengths().to_numpy().astype(np.int64),
        )

    def _word_borders(
        self, content: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets of word and text boundaries.

        Split before a space that directly precedes a word, on both sides of a line feed that does, and between
        a-z and a following comma or full stop.
        """
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        separators = np.flatnonzero(
            (content[:-1] == SPACE) | (content[:-1] == LINE_FEED)
        )
        separators = separators[
            self._begins_word[content[separators + 1]] & ~is_boundary[separators + 1]
        ]
        before_punctuation = np.flatnonzero(
            (content[1:] == COMMA) | (content[1:] == FULL_STOP)
        )
        is_boundary[separators] = is_boundary[
            separators[content[separators] == LINE_FEED] + 1
        ] = True
        is_boundary[
            before_punctuation[IS_SMALL_LETTER[content[before_punctuation]]] + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each of the distinct `words` as bytes. If the cache is full, evict all others."""
        indices = pc.index_in(self._remembered["word"], words)
        cache_hits = self._remembered.filter(indices.is_valid())
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices := indices.drop_null().to_numpy()] = False
        new_entries = pa.table(
            {
                "word": (uncached := words.filter(is_miss)),
                "ids": self._encoded(uncached),
            }
        )
        retained = (
            self._remembered
            if self._remembered.nbytes + new_entries.nbytes <= REMEMBERED_BYTES
            else cache_hits
        )
        self._remembered = (
            pa.concat_tables([retained, new_entries]) if len(new_entries) else retained
        )
        input_order = np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        return (
            pa.concat_tables([cache_hits, new_entries])["ids"]
            .combine_chunks()
            .take(input_order)
        )

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Tokenize `words`. Space-prefixed words can safely be joined to the previous word to save tokenizer calls."""
        if not len(words):
            return words
        content, offsets = _bytes_and_offsets(words)
        starts = offsets[:-1]
        second_bytes = content.take(offsets[:-1] + 1, mode="clip")
        can_append = (
            (content[starts] == SPACE)
            & (np.diff(offsets) > 1)
            & self._begins_word[second_bytes]
        )
        can_append[::WORDS_PER_TEXT] = False
        ids = self._by_tokenizer(
            _split_at_offsets(content, offsets[np.append(~can_append, True)])
        ).ids.astype(ID_TYPE)
        return _split_at_offsets(
            ids,
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize,
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens map directly to the input bytes and never depend on a neighbouring word."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n,.")
            for token in added_tokens
        )
    )


def _split_at_offsets(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    list_array = pa.LargeListArray.from_arrays(
        [0, len(strings)], strings.cast(pa.large_binary())
    )
    joined = pc.binary_join(list_array, pa.scalar(b"", pa.large_binary()))[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), counts_to_offsets(
        pc.binary_length(strings).to_numpy()
    )
