"""A SentencePiece model as a cascade of weighted finite-state transducers over the tropical semiring.

    ids = shortest_path(compose(text, normaliser, lexicon, grammar))

The lexicon is a trie that maps each piece to its id. An out-of-vocabulary character falls back to its bytes, or
to the unknown id if the model has no byte pieces. In a unigram model, a piece's weight is its negated score,
user-defined pieces have near-zero weight, and any piece may follow any other.

BPE scores are merge ranks, so summing them is meaningless. However, a sequence of pieces is a valid BPE output if
and only if every adjacent pair is (Berglund and van der Merwe, Formalizing BPE Tokenization, 2023). The BPE grammar
therefore tracks the previous piece, and its arcs have weight 0 for valid pairs and infinity otherwise.
"""

import math
import re
from collections.abc import Callable, Iterable
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from pagetempo.llm.piece_model import BYTE, NORMAL, SPACE_MARK, USER_DEFINED, PieceModel

# SentencePiece's unknown-character penalty (added to the worst piece's weight) and total user-defined piece weight.
FALLBACK_PENALTY, USER_DEFINED_WEIGHT = 10.0, 0.1
LOG_ZERO = -math.inf

Grammar = Callable[[str, str], float]


class Normaliser:
    """The normalisation transducer. It is deterministic and unweighted, so each input has exactly one output."""

    def __init__(self, model: PieceModel):
        self._rules = model.rewrites
        self._prefix = " " * model.adds_prefix
        self._squeezes = model.squeezes_spaces
        self._longest = max(map(len, self._rules), default=0)
        single_chars = (rule for rule in self._rules if len(rule) == 1)
        suffix_chars = (c for rule in self._rules for c in rule[1:])
        protected = _longest_match_pattern(
            text.replace(" ", SPACE_MARK) for text in model.ids_of(USER_DEFINED)
        )
        self._affected = re.compile(
            f"(?s)({protected})|.{_char_class_pattern(suffix_chars)}+|{_char_class_pattern(single_chars)}"
        )

    def __call__(self, text: str) -> str:
        output = self._affected.sub(self._rewrite, text) if self._rules else text
        if self._squeezes:
            output = re.sub("  +", " ", output).lstrip(" ")
        output = (self._prefix + output).replace(SPACE_MARK, " ") if text else ""
        return output.rstrip(" ") if self._squeezes else output

    def _rewrite(self, match: re.Match) -> str:
        """Apply the longest matching rule at each position, leaving user-defined pieces unchanged."""
        if match[1]:
            return match[1]
        segment, position, output = match[0], 0, []
        while position < len(segment):
            candidates = (
                segment[position : position + length]
                for length in range(self._longest, 1, -1)
            )
            source = next(
                (candidate for candidate in candidates if candidate in self._rules),
                segment[position],
            )
            output.append(self._rules.get(source, source))
            position += len(source)
        return "".join(output)


def _char_class_pattern(characters: Iterable[str]) -> str:
    escaped = re.escape("".join(sorted(set(characters))))
    return f"[{escaped}]" if escaped else r"[^\s\S]"


def _longest_match_pattern(texts: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(texts, key=len, reverse=True))) or "(?!)"


class PieceTransducer:
    """The lexicon and grammar transducers, composed lazily with the input text during the search."""

    def __init__(self, model: PieceModel):
        pieces = [
            (piece_id, text, score)
            for piece_id, (text, score, kind) in enumerate(model.pieces)
            if kind == NORMAL
        ]
        self._byte_ids = {
            int(text[1:-1], 16): piece_id
            for text, piece_id in model.ids_of(BYTE).items()
        }
        self.unknown_id = model.unknown_id
        user_defined = model.ids_of(USER_DEFINED)
        self._scores = {text: score for _, text, score in pieces}
        self._remembers = model.merges_pairs
        self._fallback_weight = FALLBACK_PENALTY - min(
            self._scores.values(), default=0.0
        )
        if model.merges_pairs:
            pieces = [
                (piece_id, text, 0.0)
                for piece_id, text, _ in pieces
                if self._history(text)
            ]
            self._fallback_weight, self._histories = 0.0, {}
        pieces += [
            (piece_id, text, -USER_DEFINED_WEIGHT)
            for text, piece_id in user_defined.items()
        ]
        self._frozen = {
            text: [piece_id]
            for text, piece_id in user_defined.items()
            if model.merges_pairs
        }
        self._around_frozen = re.compile(f"({_longest_match_pattern(self._frozen)})")
        # Each lexicon state maps characters to next states, and None to the final arc of a piece.
        self._start = {}
        self._inside_piece = np.zeros((256, 256), bool)
        self._inside_piece[:, 0x80:0xC0] = True
        for piece_id, text, score in pieces:
            state = self._start
            for character in text:
                state = state.setdefault(character, {})
            state[None] = text, (piece_id,), -score
            for pair in pairwise(text.encode()):
                self._inside_piece[pair] = True

    def gaps(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of byte boundaries in normalised text that no arc spans, where a search can safely be split."""
        return ~self._inside_piece.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )

    def _history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return a piece's BPE merge steps as (first part, last part, next merge score), or None if unreachable."""
        parts, history = list(piece), []
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, LOG_ZERO)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == LOG_ZERO:
                return None
            history.append((parts[0], parts[-1], best_score))
            position = scores.index(best_score)
            parts[position : position + 2] = [parts[position] + parts[position + 1]]
        return [*history, (piece, piece, LOG_ZERO)]

    def grammar(self, left: str, right: str) -> float:
        """Return the weight of `right` after `left`: infinite if BPE would merge across them before both are built."""
        cache = self._histories
        left_steps, right_steps = (
            iter(cache.get(piece) or cache.setdefault(piece, self._history(piece)))
            for piece in (left, right)
        )
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            # Ties between merge scores are broken leftmost first.
            boundary_score = self._scores.get(tail + head, LOG_ZERO)
            if boundary_score > left_score and boundary_score >= right_score:
                return math.inf
            if left_score == right_score == LOG_ZERO:
                return 0.0
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def ids(self, text: str, grammar: Grammar) -> list[int]:
        """Encode normalised text. BPE matches user-defined pieces first, left to right, and never merges them."""
        if not self._frozen:
            return self.shortest_path(text, grammar)
        parts = self._around_frozen.split(text)
        return [
            piece_id
            for part in parts
            for piece_id in self._frozen.get(part) or self.shortest_path(part, grammar)
        ]

    def shortest_path(self, text: str, grammar: Grammar) -> list[int]:
        """Return the ids on the minimum-weight path through normalised text, using Dijkstra's algorithm.

        Ties favour the path that has consumed the most input, so a BPE search explores few alternatives.
        Grammar arcs have weight 0 or infinity and are evaluated lazily. `grammar` may be cached.
        """
        length, visited = len(text), set()
        frontier = [(0.0, length, "", "", (), None)]
        while True:
            weight, remaining, piece, prev_piece, ids, path = heappop(frontier)
            context = piece if self._remembers else ""
            if (
                prev_piece
                and grammar(prev_piece, piece)
                or (remaining, context) in visited
            ):
                continue
            path = ids, path
            if not remaining:
                return _backtrack(path)
            visited.add((remaining, context))
            state, next_char = self._start, text[-remaining]
            if None not in state.get(next_char, ()):
                ids = self._fallback(next_char)
                heappush(
                    frontier,
                    (
                        weight + self._fallback_weight,
                        remaining - 1,
                        next_char,
                        context,
                        ids,
                        path,
                    ),
                )
            while remaining and (state := state.get(text[-remaining])):
                remaining -= 1
                if arc := state.get(None):
                    heappush(
                        frontier,
                        (weight + arc[2], remaining, arc[0], context, arc[1], path),
                    )

    def _fallback(self, character: str) -> tuple[int, ...]:
        if not self._byte_ids:
            return (self.unknown_id,)
        return tuple(
            self._byte_ids[byte] for byte in character.replace(" ", SPACE_MARK).encode()
        )


def _backtrack(path: tuple | None) -> list[int]:
    reversed_ids = []
    while path:
        ids, path = path
        reversed_ids += ids[::-1]
    return reversed_ids[::-1]
