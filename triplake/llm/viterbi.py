"""Streaming Viterbi search for the best segmentation of a text into vocabulary pieces.

For each character boundary, the search stores the last piece of the best path to it. That piece's length acts as a
backpointer. The window is the longest suffix of the input that is a prefix of some piece, so it never exceeds the
longest piece, and any future path passes through one of its boundaries. Once the backpointers of all those boundaries
converge, the pieces before the convergence point are final: they are emitted and removed from the lattice.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence

_UNKNOWN_PENALTY = 10.0
# A prime, so that pair keys are distributed across all cache slots.
_PAIR_SLOTS = 524_287

# One entry per boundary since the last commit: the last piece of the best path to it, and the state for the next step.
LatticeEntry = tuple[str, float]
Lattice = list[LatticeEntry]


class UnigramViterbi:
    """Finds the segmentation with the highest sum of ``scores``. An out-of-vocabulary character is its own piece."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = dict(scores)
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._longest = max(map(len, scores), default=1)
        pieces = {piece: piece for piece in scores}
        prefixes = {
            "",
            *(
                piece[:length]
                for piece in scores
                for length in range(1, len(piece) + 1)
            ),
        }
        self._endings = {
            prefix: tuple(
                pieces[prefix[start:]]
                for start in range(len(prefix))
                if prefix[start:] in pieces
            )
            for prefix in prefixes
        }

    def pieces(self, chunks: Iterable[str]) -> Iterator[str]:
        """Segment a text streamed in chunks, yielding finalized pieces before reading the next chunk."""
        suffix_pieces = self._endings
        viterbi_step = self._arrive
        lattice, window = [("", 0)], ""
        for chunk in chunks:
            for character in chunk:
                window += character
                while window not in suffix_pieces:
                    window = window[1:]
                lattice.append(viterbi_step(lattice, suffix_pieces[window], character))
            if len(lattice) > self._longest:
                yield from _commit_pieces(
                    lattice, _find_convergence_point(lattice, len(window))
                )
        yield from _commit_pieces(lattice, len(lattice) - 1)

    def _arrive(
        self, lattice: Lattice, candidates: Sequence[str], character: str
    ) -> LatticeEntry:
        """Return the best piece ending at this character and its path score. Ties go to the longest piece."""
        entries = [
            (piece, lattice[-len(piece)][1] + self._scores[piece])
            for piece in candidates
        ]
        if character not in self._scores:
            entries.append((character, lattice[-1][1] + self._unknown_score))
        return max(entries, key=lambda entry: entry[1])


class MergeViterbi(UnigramViterbi):
    """Finds the byte-pair encoding (BPE) segmentation, which merges adjacent symbols in order of their ``scores``.

    The scores are ranks, so their sum is meaningless. However, a sequence of pieces is the BPE encoding of its text if
    and only if every adjacent pair is the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE
    tokenization", 2023). Such transitions have zero cost and all others are invalid, so one path reaches each boundary.

    Pair validity is stored in a fixed-size, direct-mapped cache. Each slot holds the key of the last pair mapped to
    it, negated if that pair is invalid.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._numbers = {piece: piece_id for piece_id, piece in enumerate(scores, 1)}
        self._verdicts = array("q", [0]) * _PAIR_SLOTS

    def _arrive(
        self, lattice: Lattice, candidates: Sequence[str], character: str
    ) -> LatticeEntry:
        """Return the only piece that validly extends its path, and the base key for pairs starting with that piece."""
        piece_ids = self._numbers
        pair_cache = self._verdicts
        for piece in candidates:
            prev_piece, base_key = lattice[-len(piece)]
            pair_key = base_key + piece_ids[piece]
            signed_key = pair_cache[pair_key % _PAIR_SLOTS]
            if abs(signed_key) != pair_key:
                signed_key = pair_cache[pair_key % _PAIR_SLOTS] = (
                    pair_key
                    if self._merged(prev_piece + piece)[-1] == piece
                    else -pair_key
                )
            if signed_key > 0:
                return piece, piece_ids[piece] * len(piece_ids)
        return character, 0

    def _merged(self, text: str) -> list[str]:
        """Byte-pair encode the text of two pieces by repeatedly merging the best adjacent pair (leftmost on ties)."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols


def _find_convergence_point(lattice: Lattice, window_size: int) -> int:
    """Return the last boundary shared by the best paths to all boundaries in the window."""
    frontier = set(range(len(lattice) - 1 - window_size, len(lattice)))
    while len(frontier) > 1:
        rightmost = max(frontier)
        frontier.remove(rightmost)
        frontier.add(rightmost - len(lattice[rightmost][0]))
    return frontier.pop()


def _commit_pieces(lattice: Lattice, end: int) -> list[str]:
    """Return the pieces up to boundary ``end``, and trim the lattice in place so that it starts there."""
    pieces, boundary = [], end
    while boundary:
        pieces.append(lattice[boundary][0])
        boundary -= len(pieces[-1])
    del lattice[:end]
    return pieces[::-1]
