"""Encode and decode text with a SentencePiece BPE model.

The encoder does not replay merges on the input. A sequence of pieces is the encoding of its text if and only if every
adjacent pair is compatible, meaning that encoding the pair's concatenated text yields the same two pieces. Each prefix
of a word therefore has exactly one possible last piece: the Aho-Corasick match ending there that is compatible with the
last piece of the preceding prefix. A dynamic programming table of last pieces is filled left to right, and the token
ids are recovered by backtracking.

The sentencepiece library is used only to parse the model file and to check on a probe text that the model is supported.
"""

import itertools
import math
import re
import struct
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    to_utf8_bytes,
    with_computed_columns,
)
from firmatlas.llm.vocabularies import TOKEN_ID_DTYPE, WordCache, read_vocabulary

SPACE_MARKER = "▁"
_BATCH_BYTES = 2 << 20
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_MAX_CACHED_PAIRS = 500_000
_PROBE_TEXT = "  A ﬁne\tcafé,\n１２ \U0001f9ec\x01 <s>  "


@dataclass(frozen=True)
class PieceModel:
    """A model's lookup tables. They are broadcast to the executors, and their size scales with the vocabulary.

    ``pieces`` are the strings reachable through merges. ``ids`` holds each piece's packed token ids and ``histories``
    its merge history: the first symbol, last symbol and next merge score at every step. ``surfaces`` holds the bytes
    that each id decodes to, and ``opens_word`` flags the ids whose piece starts with a space.
    """

    scores: dict[str, float]
    pieces: list[str]
    ids: list[bytes]
    histories: list[tuple[tuple[str, str, float], ...]]
    byte_ids: list[bytes]
    begin: bytes
    end: bytes
    surfaces: list[bytes]
    opens_word: list[bool]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model. It must have byte fallback, BOS/EOS ids, and no normalisation or user-defined symbols."""
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=read_vocabulary(path)
        )
        tokens = [
            processor.id_to_piece(token_id)
            for token_id in range(processor.vocab_size())
        ]
        packed_ids = {
            token: struct.pack("<I", token_id) for token_id, token in enumerate(tokens)
        }
        byte_tokens = [f"<0x{byte:02X}>" for byte in range(256)]
        special_tokens = {
            token: (
                bytes.fromhex(token[3:5])
                if processor.is_byte(token_id)
                else processor.decode([token_id]).encode()
            )
            for token_id, token in enumerate(tokens)
            if processor.is_byte(token_id)
            or processor.is_control(token_id)
            or processor.is_unknown(token_id)
        }
        scores = {
            token: processor.get_score(token_id)
            for token_id, token in enumerate(tokens)
            if token not in special_tokens
        }
        unsupported_error = ValueError(
            f"{path} is no BPE model with byte fallback that leaves texts as they are."
        )
        if (
            not special_tokens.keys() >= set(byte_tokens)
            or min(processor.bos_id(), processor.eos_id()) < 0
        ):
            raise unsupported_error
        byte_ids = [packed_ids[token] for token in byte_tokens]
        symbols = {symbol: symbol for symbol in [*scores, *"".join(scores)]}
        histories = {
            symbol: history
            for symbol in symbols
            if (history := _trace_merges(symbol, scores, symbols))
        }
        model = cls(
            scores=scores,
            pieces=list(histories),
            ids=[
                packed_ids.get(piece)
                or b"".join(byte_ids[byte] for byte in piece.encode())
                for piece in histories
            ],
            histories=list(histories.values()),
            byte_ids=byte_ids,
            begin=packed_ids[tokens[processor.bos_id()]],
            end=packed_ids[tokens[processor.eos_id()]],
            surfaces=[
                special_tokens.get(token, token.replace(SPACE_MARKER, " ").encode())
                for token in tokens
            ],
            opens_word=[token.startswith(SPACE_MARKER) for token in tokens],
        )
        # Probe the pieces unreachable through merges too: the library emits one only if it is a user-defined symbol.
        probe = _PROBE_TEXT + " ".join(scores.keys() - histories.keys())
        if SentencePieceEncoder(model).encode([probe])[0].tolist() != processor.encode(
            probe
        ):
            raise unsupported_error
        return model


class SentencePieceEncoder:
    """Per-task encoder that holds the Aho-Corasick automaton and the caches."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece_idx, piece in enumerate(model.pieces):
            self.automaton.add_word(piece, (piece_idx, len(piece)))
        self.automaton.make_automaton()
        # True if the two bytes are adjacent in some piece, or the second is a UTF-8 continuation byte.
        self.may_join = np.zeros((256, 256), bool)
        self.may_join[:, 0x80:0xC0] = True
        byte_pairs = {
            pair
            for piece in model.pieces
            for pair in itertools.pairwise(_piece_to_bytes(piece))
        }
        self.may_join[tuple(zip(*byte_pairs))] = True
        self.known_pairs: dict[int, bool] = {}
        self.known_words = WordCache(self._encode_word)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Words are split at boundaries that no piece can span."""
        data, offsets = flatten_bytes(
            pa.array(
                [_piece_to_bytes(text and SPACE_MARKER + text) for text in texts],
                pa.large_binary(),
            )
        )
        return self.known_words.encode_texts(
            data, offsets, ~self.may_join[data[:-1], data[1:]]
        )

    def _encode_word(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode().replace(" ", SPACE_MARKER)
        pair_cache = self.known_pairs
        model = self.model
        # Last piece of the prefix ending at each character. It stays None for characters that have no piece,
        # and in the trailing sentinel slot, which represents the empty prefix at index -1.
        last_pieces: list[int | None] = [None] * (len(word) + 1)
        for end, (piece, length) in self.automaton.iter(word):
            if last_pieces[end] is None:
                prev_piece = last_pieces[end - length]
                is_compatible = prev_piece is None or pair_cache.get(
                    prev_piece << 24 | piece
                )
                if is_compatible is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[prev_piece << 24 | piece] = (
                        self._compatible(prev_piece, piece)
                    )
                if is_compatible:
                    last_pieces[end] = piece
        ids, end = [], len(word) - 1
        while end >= 0:
            piece = last_pieces[end]
            if piece is None:
                ids += [model.byte_ids[byte] for byte in reversed(word[end].encode())]
                end -= 1
            else:
                ids.append(model.ids[piece])
                end -= len(model.pieces[piece])
        return b"".join(reversed(ids))

    def _compatible(self, left: int, right: int) -> bool:
        """Replay both merge histories, highest score first, and return True if no merge across the boundary applies.

        Ties are broken in favour of the leftmost merge.
        """
        scores = self.model.scores
        left_steps = iter(self.model.histories[left])
        right_steps = iter(self.model.histories[right])
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = scores.get(left_symbol + right_symbol)
            if (
                boundary_score is not None
                and boundary_score > left_score
                and boundary_score >= right_score
            ):
                return False
            if right_score > left_score:
                right_symbol, _, right_score = next(right_steps)
            elif left_score > -math.inf:
                _, left_symbol, left_score = next(left_steps)
            else:
                return True


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    add_bos_eos: bool = True,
    packed: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add ``token_ids`` matching the sentencepiece library's output, wrapped in BOS and EOS ids if ``add_bos_eos``.

    The column is an array of ints or, if ``packed``, a binary value of little-endian unsigned 32-bit integers. Null and
    empty texts produce no ids other than BOS and EOS. Rows are encoded independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    bos, eos = (model.begin, model.end) if add_bos_eos else (b"", b"")

    def make_batch_encoder():
        encoder = SentencePieceEncoder(PieceModel(**broadcast_model.value))

        def encode_batch(bodies: pa.Array) -> list[list]:
            ids, offsets = encoder.encode(
                list(map(_decode_with_replacement, bodies.to_pylist()))
            )
            encoded = [
                bos + row_ids + eos
                for row_ids in to_binary_array(ids, offsets).to_pylist()
            ]
            return [
                (
                    encoded
                    if packed
                    else [np.frombuffer(row_ids, "<i4") for row_ids in encoded]
                )
            ]

        return encode_batch

    output_schema = pa.schema(
        {"token_ids": pa.binary() if packed else pa.list_(pa.int32())}
    )
    return with_computed_columns(
        docs, to_utf8_bytes(text), make_batch_encoder, output_schema, _BATCH_BYTES
    )


def decode_ids(
    df: DataFrame, model: PieceModel, token_ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded`` text matching the sentencepiece library's output. Accepts both ``encode_texts`` formats.

    BOS and EOS ids are skipped, and each invalid UTF-8 byte decodes to U+FFFD. A null list decodes to an empty string.
    A null or out-of-vocabulary id fails the job.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        (pa.array(model.surfaces, pa.large_binary()), model.opens_word)
    )

    def decode_batch(id_lists: pa.Array) -> list[list[str]]:
        surfaces, opens_word = broadcast_vocab.value
        ids, row_offsets = _flatten_ids(id_lists)
        data, offsets = flatten_bytes(surfaces.take(ids))
        texts = []
        for row_start, row_end in itertools.pairwise(row_offsets.tolist()):
            starts = offsets[row_start : row_end + 1]
            # Encoding prepends a space to the text, so strip it from the first piece with non-empty output.
            first_nonempty = row_start + starts.searchsorted(starts[0], "right") - 1
            has_prefix_space = (
                first_nonempty < row_end and opens_word[ids[first_nonempty]]
            )
            text_spans = itertools.pairwise(
                [starts[0], *starts[1:][starts[1:] == starts[:-1]], starts[-1]]
            )
            texts.append(
                "".join(
                    _decode_with_replacement(data[a:b].tobytes()) for a, b in text_spans
                )[int(has_prefix_space) :]
            )
        return [texts]

    return with_computed_columns(
        df, F.col(token_ids), lambda: decode_batch, pa.schema({"decoded": pa.string()})
    )


def _flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_nested(id_lists.type):
        return id_lists.flatten().to_numpy(), lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
    data, offsets = flatten_bytes(id_lists)
    return data.view(TOKEN_ID_DTYPE), offsets // 4


def _piece_to_bytes(text: str) -> bytes:
    return text.replace(SPACE_MARKER, " ").encode()


def _decode_with_replacement(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _trace_merges(
    piece: str, scores: dict[str, float], interned: dict[str, str]
) -> tuple[tuple[str, str, float], ...]:
    """Return the merge history of ``piece``, or an empty tuple if its characters do not merge into a single piece."""
    symbols, steps = list(piece), []
    while True:
        merge_scores = [
            scores.get(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(merge_scores, default=-math.inf)
        steps.append((interned[symbols[0]], interned[symbols[-1]], best_score))
        if best_score == -math.inf:
            return tuple(steps) if len(symbols) == 1 else ()
        idx = merge_scores.index(best_score)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
