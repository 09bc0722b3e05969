"""Vocabulary-free, language-agnostic numeric features for each passage of a text."""

import string

import numpy as np
import pyarrow as pa

from firmatlas.llm.batches import flatten_bytes, lengths_to_offsets, concat_ranges
from firmatlas.llm.hashing import Words, mix64

_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".!?",
    ",;:'\"()-",
]
# Two extra classes follow the listed ones: remaining ASCII bytes and non-ASCII bytes.
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
            len(_CHAR_CLASSES) + (b > 127),
        )
        for b in range(256)
    ],
    np.uint8,
)
_N_BYTE_BINS = 129
_N_LENGTHS = 16
_N_WORD_BINS = 64
N_FEATURES = _N_BYTE_BINS + _N_CHAR_CLASSES**2 + _N_LENGTHS + _N_WORD_BINS + 3
_NGRAM_WORDS = 5


def extract_passage_features(
    texts: pa.Array, passage_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets that delimit each text.

    Each text is split into equal-sized passages of at most ``passage_bytes``; an empty text yields one passage. The
    features are normalized histograms of bytes, character-class bigrams, word lengths and word hashes, the fractions
    of words repeated within the passage and of word 5-grams repeated within the text, and the text length as a
    fraction of ``passage_bytes``, capped at 1. All features are bounded regardless of text length, so a text much
    longer than any in the training set is still scored on its content.
    """
    data, offsets = flatten_bytes(texts)
    text_lengths = np.diff(offsets)
    n_passages = np.maximum(-(-text_lengths // passage_bytes), 1)
    passage_to_text = np.repeat(np.arange(len(text_lengths)), n_passages)
    starts = (
        offsets[passage_to_text]
        + concat_ranges(np.zeros_like(n_passages), n_passages)
        * text_lengths[passage_to_text]
        // n_passages[passage_to_text]
    )
    passage_lengths = np.diff(starts, append=len(data))
    byte_to_passage = np.repeat(np.arange(len(starts)), passage_lengths)

    def compute_histograms(
        passage_ids: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + bins, minlength=len(starts) * n_bins
        ).reshape(-1, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    char_classes = _BYTE_TO_CHAR_CLASS[data]
    prev_classes = np.roll(char_classes, 1)
    prev_classes[starts[passage_lengths > 0]] = _BYTE_TO_CHAR_CLASS[0x20]
    words = Words(data, offsets)
    word_to_passage = byte_to_passage[words.starts]
    ngram_starts = np.flatnonzero(
        passage_to_text[word_to_passage[: 1 - _NGRAM_WORDS]]
        == passage_to_text[word_to_passage[_NGRAM_WORDS - 1 :]]
    )
    ngram_to_passage = word_to_passage[ngram_starts]
    proportions = [
        compute_histograms(
            byte_to_passage, np.minimum(data, _N_BYTE_BINS - 1), _N_BYTE_BINS
        ),
        compute_histograms(
            byte_to_passage,
            prev_classes * _N_CHAR_CLASSES + char_classes,
            _N_CHAR_CLASSES**2,
        ),
        compute_histograms(
            word_to_passage,
            np.minimum(words.ends - words.starts, _N_LENGTHS) - 1,
            _N_LENGTHS,
        ),
        compute_histograms(
            word_to_passage,
            (words.hashes % _N_WORD_BINS).astype(np.int64),
            _N_WORD_BINS,
        ),
        compute_histograms(
            word_to_passage, _mark_repeats(words.hashes, word_to_passage), 2
        )[:, 1:],
        compute_histograms(
            ngram_to_passage,
            _mark_repeats(
                words.shingles(_NGRAM_WORDS)[ngram_starts],
                passage_to_text[ngram_to_passage],
            ),
            2,
        )[:, 1:],
        np.minimum(text_lengths[passage_to_text, None] / passage_bytes, 1),
    ]
    return np.sqrt(np.hstack(proportions, dtype=np.float32)), lengths_to_offsets(
        n_passages
    )


def _mark_repeats(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    is_repeat = np.ones(len(hashes), np.int64)
    is_repeat[
        np.unique(hashes ^ mix64(group_ids.astype(np.uint64)), return_index=True)[1]
    ] = 0
    return is_repeat
