"""A SentencePiece model compiled to a weighted finite-state transducer from text to piece ids.

The transducer composes three components. The *normaliser* rewrites characters and escapes spaces.
The *lexicon* is an automaton of all pieces, with byte fallback for out-of-vocabulary characters.
The *grammar* weights each piece given the previous one. Composing them with a text yields a lattice
with one state per character, whose shortest path in the tropical semiring is the encoding.

In a unigram model, a piece's weight is its negated score, regardless of context. BPE scores only
define merge priority, so summing them would produce a different segmentation than merging does.
However, a sequence is the BPE encoding if and only if every adjacent pair is the encoding of its
own text. The BPE grammar therefore gives those pairs weight 0 and all other pairs infinite weight.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from itertools import accumulate, groupby, pairwise

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE = "▁"
NUM_CODE_POINTS = 0x110000
FALLBACK_PENALTY = 10.0
SYMBOL_REWARD = 1e9


@dataclass(frozen=True)
class Transducer:
    """The compiled lookup tables of a SentencePiece model.

    Each lexicon state corresponds to one of the piece ``prefixes``. Entry ``n`` of ``transitions``
    encodes the state and code point that lead to state ``n + 1``. ``sizes``, ``weights`` and ``ids``
    are indexed by state, and non-final states have infinite weight. ``adjoins`` is an adjacency matrix
    recording which pairs of ``letters`` occur consecutively in any piece.
    """

    rewrites: ahocorasick.Automaton | None
    squeezes_spaces: bool
    dummy_prefix: str
    symbols: re.Pattern | None
    letters: np.ndarray
    adjoins: np.ndarray
    prefixes: list[str]
    transitions: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    merge_scores: dict[str, float]
    surfaces: np.ndarray
    opening_surfaces: np.ndarray
    histories: dict[int, list[tuple[float, str, str]]] = field(default_factory=dict)

    def normalise(self, text: str) -> str:
        """Apply the rewrite rules using leftmost-longest matching, then escape spaces."""
        if not text:
            return text
        if self.rewrites:
            matches = sorted(
                (last + 1 - size, -size, new)
                for last, (size, new) in self.rewrites.iter(text)
            )
            parts, cursor = [], 0
            for start, negated_size, new in matches:
                if start >= cursor:
                    parts += [text[cursor:start], new]
                    cursor = start - negated_size
            text = "".join([*parts, text[cursor:]])
        if self.squeezes_spaces:
            return (self.dummy_prefix + re.sub(" +", SPACE, text.lstrip(" "))).rstrip(
                SPACE
            )
        return self.dummy_prefix + text.replace(" ", SPACE)

    def may_follow(self, left_state: int, right_state: int) -> bool:
        """Return whether two pieces can be adjacent in an encoding.

        Replays their BPE merges by descending score and rejects the pair if a merge across the
        boundary would take priority.
        """
        if not self.merge_scores:
            return True
        for state in (left_state, right_state):
            if state not in self.histories:
                self.histories[state] = _trace_merges(
                    self.prefixes[state], self.merge_scores
                )
        left_steps = iter(self.histories[left_state])
        right_steps = iter(self.histories[right_state])
        (left_score, _, tail), (right_score, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self.merge_scores.get(tail + head, -math.inf)
            # Break ties in favour of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, tail = next(left_steps)
            else:
                right_score, head, _ = next(right_steps)

    def decode(self, ids: np.ndarray) -> str:
        """Decode piece ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        parts = self.surfaces[ids].tolist()
        for i, part in enumerate(parts):
            parts[i] = self.opening_surfaces[ids[i]]
            if parts[i] or (part and not self.squeezes_spaces):
                break
        # A control piece emits no text, but still terminates a byte sequence.
        return "".join(_decode_utf8(b"".join(run)) for _, run in groupby(parts, bool))


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def compile_model(model_bytes: bytes) -> Transducer:
    """Compile the contents of a unigram or BPE ``.model`` file."""
    model = ModelProto.FromString(model_bytes)
    types = ModelProto.SentencePiece
    spec = model.normalizer_spec
    trainer_spec = model.trainer_spec

    def get_ids(piece_type: int) -> dict[str, int]:
        return {
            piece.piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == piece_type
        }

    is_supported = (
        spec.escape_whitespaces
        and not trainer_spec.treat_whitespace_as_suffix
        and not get_ids(types.UNUSED)
    )
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not is_supported
    ):
        raise ValueError(
            "Only unigram and BPE models with leading space marks and no unused pieces compile."
        )
    scores = {
        piece.piece: piece.score for piece in model.pieces if piece.type == types.NORMAL
    }
    is_bpe = trainer_spec.model_type == TrainerSpec.BPE
    symbols = get_ids(types.USER_DEFINED)
    weights = _compute_piece_weights(scores, is_bpe) | {
        symbol: -SYMBOL_REWARD * len(symbol) ** 2 for symbol in symbols
    }
    prefixes = sorted(
        {prefix for piece in weights for prefix in accumulate(piece, initial="")}
    )
    states = {prefix: state for state, prefix in enumerate(prefixes)}
    ids, (unknown_id,) = (
        get_ids(types.NORMAL) | symbols,
        get_ids(types.UNKNOWN).values(),
    )
    rewrites = None
    if spec.precompiled_charsmap:
        rewrites = ahocorasick.Automaton()
        rules = dict(SentencePieceNormalizer(model_proto=model_bytes).decompile())
        for old, new in (rules | {symbol: symbol for symbol in symbols}).items():
            rewrites.add_word(old, (len(old), new))
        rewrites.make_automaton()

    def decode_piece(piece: ModelProto.SentencePiece, is_first: bool) -> bytes:
        if piece.type == types.BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        strip_space = is_first and (
            spec.add_dummy_prefix or spec.remove_extra_whitespaces
        )
        text = piece.piece.removeprefix(SPACE if strip_space else "").replace(
            SPACE, " "
        )
        return (
            {types.CONTROL: "", types.UNKNOWN: trainer_spec.unk_surface}
            .get(piece.type, text)
            .encode()
        )

    return Transducer(
        rewrites=rewrites,
        squeezes_spaces=spec.remove_extra_whitespaces,
        dummy_prefix=SPACE if spec.add_dummy_prefix else "",
        symbols=(
            re.compile("|".join(map(re.escape, sorted(symbols, reverse=True))))
            if symbols
            else None
        ),
        **_build_adjacency_tables(scores),
        prefixes=prefixes,
        transitions=np.array(
            [
                states[prefix[:-1]] * NUM_CODE_POINTS + ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        ),
        sizes=np.array([len(prefix) for prefix in prefixes]),
        weights=np.array([weights.get(prefix, math.inf) for prefix in prefixes]),
        ids=np.array([ids.get(prefix, unknown_id) for prefix in prefixes], np.int32),
        byte_ids=np.array(
            [piece_id for _, piece_id in sorted(get_ids(types.BYTE).items())], np.int32
        ),
        unknown_id=unknown_id,
        merge_scores=scores if is_bpe else {},
        surfaces=np.array(
            [decode_piece(piece, False) for piece in model.pieces], object
        ),
        opening_surfaces=np.array(
            [decode_piece(piece, True) for piece in model.pieces], object
        ),
    )


def _compute_piece_weights(scores: dict[str, float], is_bpe: bool) -> dict[str, float]:
    """Compute piece weights, plus fallback weights for characters that only occur inside longer pieces."""
    fallbacks = dict.fromkeys("".join(scores), FALLBACK_PENALTY - min(scores.values()))
    weights = fallbacks | {piece: -score for piece, score in scores.items()}
    if is_bpe:
        # A piece that cannot be produced by merging its own characters never appears in an encoding.
        return {
            piece: 0.0
            for piece in weights
            if _trace_merges(piece, scores)[-1][1] == piece
        }
    return weights


def _trace_merges(piece: str, scores: dict[str, float]) -> list[tuple[float, str, str]]:
    """Run BPE on a piece and return ``(next merge score, first part, last part)`` for each step."""
    parts, steps = list(piece), []
    while True:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores, default=-math.inf)
        steps.append((best_score, parts[0], parts[-1]))
        if best_score == -math.inf:
            return steps
        i = pair_scores.index(best_score)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def _build_adjacency_tables(scores: dict[str, float]) -> dict[str, np.ndarray]:
    """Build the character index ``letters`` and the adjacency matrix ``adjoins``.

    Characters that have no neighbour in any piece map to index 0.
    """
    pairs = to_code_points(
        "".join(left + right for piece in scores for left, right in pairwise(piece))
    )
    alphabet = np.unique(pairs)
    char_indices = np.zeros(NUM_CODE_POINTS, np.int32)
    char_indices[alphabet] = np.arange(1, len(alphabet) + 1)
    adjacency = np.zeros((len(alphabet) + 1,) * 2, bool)
    adjacency[char_indices[pairs[::2]], char_indices[pairs[1::2]]] = True
    return {"letters": char_indices, "adjoins": adjacency}


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            data.decode(errors="surrogateescape"),
        )
