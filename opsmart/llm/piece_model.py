"""Segment a word into SentencePiece pieces using Viterbi decoding over an Aho-Corasick automaton.

The automaton scans the word once. At each position its output links yield every piece that ends there,
and each match is used to update the best score for that position.

In a unigram model, scores are log probabilities and the best path is the encoding. In a BPE model they
are merge priorities, and the encoding is the unique path with no merge across any piece boundary. For BPE
the same pass prunes all other transitions, so both model types produce the same ids as SentencePiece.
"""

import math
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick

SPACE = "▁"

# Field numbers, model types and piece types from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_DUMMY_PREFIX, _ESCAPE_SPACES = 3, 5
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6

_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "
_NEG_INF = -math.inf


class PieceModel:
    """A unigram or BPE model, read from the content of its file.

    `surfaces[id]` is the UTF-8 text of a piece, and `starts_word[id]` whether it starts with a space.
    """

    def __init__(self, model_bytes: bytes):
        fields = list(_fields(model_bytes))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        self._scores = {
            text: score for text, score, piece_type in pieces if piece_type == _NORMAL
        }
        if (
            trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, True)
            or any(piece_type in (_USER_DEFINED, _UNUSED) for *_, piece_type in pieces)
            or any(re.search(f"[^{SPACE}]{SPACE}", text) for text in self._scores)
        ):
            raise ValueError(
                "Need a unigram or BPE model without user-defined pieces, whose spaces only start pieces."
            )

        self.adds_prefix = bool(normalizer.get(_DUMMY_PREFIX, True))
        self.surfaces = [
            _surface_bytes(text, piece_type) for text, _, piece_type in pieces
        ]
        self.starts_word = [
            piece_type == _NORMAL and text.startswith(SPACE)
            for text, _, piece_type in pieces
        ]
        self._merges = trainer.get(_MODEL_TYPE) == _BPE
        self._unknown_id = [piece_type for *_, piece_type in pieces].index(_UNKNOWN)
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._byte_ids = {
            self.surfaces[piece_id][0]: piece_id
            for piece_id, (*_, piece_type) in enumerate(pieces)
            if piece_type == _BYTE
        }
        self._stay_apart = lru_cache(maxsize=1 << 18)(self._stay_apart)
        self._histories = {}
        self._automaton = ahocorasick.Automaton()
        for piece_id, (text, score, piece_type) in enumerate(pieces):
            if piece_type == _NORMAL:
                self._histories[piece_id] = (
                    self._history(text) if self._merges else [(_NEG_INF, text, text)]
                )
                if self._histories[piece_id][-1][1] == text:
                    self._automaton.add_word(text, (len(text), score, piece_id))
        # A character that only appears inside longer pieces still needs its own transition.
        for char in {
            char for text in self._scores for char in text
        } - self._scores.keys():
            self._automaton.add_word(char, (1, self._unknown_score, -ord(char) - 1))
            self._histories[-ord(char) - 1] = [(_NEG_INF, char, char)]
        self._automaton.make_automaton()

    def segment(self, word: str) -> list[int]:
        """Return the piece ids of a normalized word. Unknown characters use byte fallback, or else the unknown id."""
        best_scores: list[float] = [0.0] * (len(word) + 1)
        best_ids: list[int | None] = [None] * (len(word) + 1)
        best_lengths = [1] * (len(word) + 1)
        is_bpe = self._merges
        is_valid_boundary = self._stay_apart
        for position, (length, score, piece_id) in self._automaton.iter(word):
            end = position + 1
            if is_bpe:
                prev_id = best_ids[end - length]
                if best_ids[end] is not None or not (
                    prev_id is None or is_valid_boundary(prev_id, piece_id)
                ):
                    continue
            score += best_scores[end - length]
            if best_ids[end] is None or score > best_scores[end]:
                best_scores[end], best_ids[end], best_lengths[end] = (
                    score,
                    piece_id,
                    length,
                )

        ids, end = [], len(word)
        while end:
            if best_ids[end] is not None and best_ids[end] >= 0:
                ids.append(best_ids[end])
            elif self._byte_ids:
                ids += [
                    self._byte_ids[byte] for byte in reversed(word[end - 1].encode())
                ]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
            end -= best_lengths[end]
        return ids[::-1]

    def _history(self, text: str) -> list[tuple[float, str, str]]:
        """Return the BPE merge history of a piece as (next merge score, first symbol, last symbol) per step."""
        symbols, steps = list(text), []
        while True:
            pair_scores = [
                self._scores.get(left + right, _NEG_INF)
                for left, right in zip(symbols, symbols[1:])
            ]
            score = max(pair_scores, default=_NEG_INF)
            steps.append((score, symbols[0], symbols[-1]))
            if score == _NEG_INF:
                return steps
            index = pair_scores.index(score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return True if BPE never merges across the boundary of two pieces. Ties go to the leftmost merge."""
        left_steps = iter(self._histories[left_id])
        right_steps = iter(self._histories[right_id])
        (left_score, _, tail), (right_score, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, _NEG_INF)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NEG_INF:
                return True
            if left_score >= right_score:
                left_score, _, tail = next(left_steps)
            else:
                right_score, head, _ = next(right_steps)


def _parse_piece(entry: dict) -> tuple[str, float, int]:
    [score] = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
    return entry[_TEXT].decode(), score, entry.get(_TYPE, _NORMAL)


def _surface_bytes(text: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes.fromhex(text[3:5])
    return (
        {_UNKNOWN: _UNKNOWN_TEXT, _CONTROL: ""}
        .get(piece_type, text.replace(SPACE, " "))
        .encode()
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
