"""Executor-side text tokenization using the tokenizers library."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tastemill.llm.words import sizes_to_offsets, concat_ranges, utf8_bytes
from tastemill.operators.arrays import pickle_module_by_value

# A task clears its cache once the cached text pieces exceed this many bytes.
MEMO_BYTES = 1 << 24
# Maximum number of uncached pieces concatenated into one tokenizer call.
PIECES_PER_CALL = 256


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level BPE tokenizer always starts a new token at a space that follows a visible character. Texts are split
    at those positions and only uncached pieces are tokenized, which is several times faster. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = _token_bytes(self.tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts are treated as empty."""
        if self.token_bytes is None:
            ids_per_text = [self._ids(text) for text in texts.fill_null("").to_pylist()]
            return np.fromiter(
                chain.from_iterable(ids_per_text), np.uint32
            ), sizes_to_offsets([len(ids) for ids in ids_per_text])
        content, text_offsets = utf8_bytes(texts)
        splits = _safe_split_mask(content)
        splits[text_offsets] = True
        splits = np.flatnonzero(splits)
        pieces = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(content)
        )
        pieces = pc.dictionary_encode(pieces)
        cache_indices = self._look_up(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self.id_bounds[cache_indices]
        sizes = self.id_bounds[cache_indices + 1] - starts
        return (
            self.ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(splits, text_offsets)],
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self.pieces, self.ids, self.id_bounds = (
            pa.array([], pa.large_string()),
            np.zeros(0, np.uint32),
            sizes_to_offsets([]),
        )

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if self.pieces.nbytes > MEMO_BYTES:
            self._forget()
        input_indices = pc.index_in(self.pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.pieces) + np.arange(len(misses))
        self._remember(pieces.take(misses))
        return cache_indices

    def _remember(self, pieces: pa.Array) -> None:
        content, offsets = utf8_bytes(pieces)
        is_chunk_boundary = ~_safe_split_mask(content)[offsets]
        is_chunk_boundary[::PIECES_PER_CALL] = True
        chunk_offsets = offsets[is_chunk_boundary].tolist()
        ids_per_chunk = (
            self._ids(content[start:end].decode())
            for start, end in zip(chunk_offsets, chunk_offsets[1:])
        )
        ids = np.fromiter(chain.from_iterable(ids_per_chunk), np.uint32)
        ends = np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets[1:])
        self.id_bounds = np.concatenate([self.id_bounds, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])
        self.pieces = pa.concat_arrays([self.pieces, pieces])


def _safe_split_mask(content: bytes) -> np.ndarray:
    """Return a mask over byte offsets (end included) marking spaces that follow visible ASCII or U+00C0 to U+07FF."""
    data = np.frombuffer(b"\0\0" + content + b"\0", np.uint8)
    second_prev = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    return (current == 0x20) & (
        (prev > 0x20) & (prev < 0x7F) | (second_prev >= 0xC3) & (second_prev <= 0xDF)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(symbol in vocabulary for symbol in pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens.values()
        )
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes


pickle_module_by_value(__name__)
