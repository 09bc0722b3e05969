"""Helpers shared by the two tokenizer operators: vocabulary file loading and a cache of encoded words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from firmatlas.llm.batches import to_binary_array, flatten_bytes

TOKEN_ID_DTYPE = "<u4"
_CACHED_BYTES = 96 << 20
_ENTRY_OVERHEAD_BYTES = 150


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file on the driver. A bare file name is resolved against ``TOKENIZER_DIR``."""
    base_dir = (
        os.environ.get("TOKENIZER_DIR", "") if os.path.basename(path) == path else ""
    )
    return Path(base_dir, path).read_bytes()


class WordCache(dict):
    """Cache of each word's packed token ids, encoded on first use and cleared when it exceeds its memory limit."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self.encode = encode
        self.n_bytes = 0

    def __missing__(self, word: bytes) -> bytes:
        token_ids = self.encode(word)
        self.n_bytes += _ENTRY_OVERHEAD_BYTES + 2 * len(token_ids)
        if self.n_bytes > _CACHED_BYTES:
            self.clear()
            self.n_bytes = 0
        self[word] = token_ids
        return token_ids

    def encode_texts(
        self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated texts, returning a flat array of token ids and each text's offset into it.

        ``breaks`` is a mask with one entry per pair of adjacent bytes, true where a word ends between them.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = breaks
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            [self[word] for word in words.dictionary.to_numpy(zero_copy_only=False)],
            pa.large_binary(),
        )
        packed, word_offsets = flatten_bytes(encoded.take(words.indices))
        token_ids = packed.view(TOKEN_ID_DTYPE)
        return (
            token_ids,
            word_offsets[np.searchsorted(boundaries, offsets)] // token_ids.itemsize,
        )
