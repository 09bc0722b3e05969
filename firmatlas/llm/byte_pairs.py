"""Byte-level BPE encoding from a ``tokenizers`` definition file, cached so that each distinct word is encoded once."""

import json
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from firmatlas.llm.batches import flatten_bytes
from firmatlas.llm.vocabularies import WordCache

_SPLIT_BEFORE_CHARS = " \n.,"
# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all others to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
_BLANK = " ".translate(_BYTE_TO_CODE_POINT)
_LINE_FEED = "\n".translate(_BYTE_TO_CODE_POINT)


def validate_byte_level_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if encoding word by word could produce different ids than encoding the whole text."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_on_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsafe_tokens = [
        t
        for t in config["added_tokens"]
        if t["lstrip"] or t["rstrip"] or set(t["content"]) & set(_SPLIT_BEFORE_CHARS)
    ]
    if (
        not splits_on_words
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or unsafe_tokens
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE that neither normalises texts nor adds a space."
        )


class BytePairEncoder:
    """Per-task BPE encoder that holds the tokenizer and its word cache."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.merge = self.tokenizer.model.tokenize
        self.known_words = WordCache(self._encode_word)
        tokens = [
            self.tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.tokenizer.get_vocab_size())
        ]
        self.ends_line = np.array([token.endswith(_LINE_FEED) for token in tokens])
        self.ends_in_stop = np.array(
            [token.rstrip("\"')]").endswith((".", "!", "?")) for token in tokens]
        )
        self.opens_word = np.array([token.startswith(_BLANK) for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, matching ``Tokenizer.encode`` without special tokens."""
        data, offsets = flatten_bytes(texts)
        return self.known_words.encode_texts(
            data, offsets, _find_safe_split_points(data)
        )

    def sentence_ends(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the exclusive token offsets at which a sentence or line ends."""
        prev_ids, next_ids = token_ids[:-1], token_ids[1:]
        return (
            np.flatnonzero(
                self.ends_line[prev_ids]
                | (self.ends_in_stop[prev_ids] & self.opens_word[next_ids])
            )
            + 1
        )

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if text.removeprefix(" ").isalpha():
            # The pre-tokenizer never splits a run of letters, and calling the BPE model directly is 3x faster.
            token_ids = [
                token.id
                for token in self.merge(
                    word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        else:
            token_ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(token_ids)}I", *token_ids)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries at which the tokenizer always splits, regardless of the wider context.

    These are before whitespace that follows non-whitespace, after a lone newline, and between a letter and a period
    or comma.
    """
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    may_end_whitespace = data <= 0x20
    may_end_whitespace[1:] |= data[:-1] == 0xC2
    may_end_whitespace[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space, is_newline, is_period, is_comma = (
        data == ord(char) for char in _SPLIT_BEFORE_CHARS
    )
    is_split = ((is_space | is_newline)[1:] & ~may_end_whitespace[:-1]) | (
        (is_period | is_comma)[1:] & is_letter[:-1]
    )
    is_split[1:] |= is_split[:-1] & is_newline[1:-1] & is_letter[2:]
    return is_split
