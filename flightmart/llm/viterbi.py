"""Streaming Viterbi segmentation of characters into vocabulary pieces."""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

NO_PIECE = -1

# The last piece of a best path: (length, piece id, output ids, gains keyed by previous piece). The length doubles as
# the backpointer. Plain tuples are used because they are the fastest to unpack in the inner loop.
_Step = tuple[int, int, Sequence[int], Mapping[int, float]]


class Segmenter:
    """Finds the segmentation that maximizes the total ``gain_fn(previous piece, piece)`` in one left-to-right pass.

    Gains must not be positive. An out-of-vocabulary character is encoded as the ids ``fallback_fn(character)`` and
    scored with ``fallback_gain``.
    """

    REMEMBERED_GAINS = 500_000

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        gain_fn: Callable[[int, int], float],
        fallback_fn: Callable[[str], Sequence[int]],
        fallback_gain: float,
    ):
        self._gain = gain_fn
        self._fallback = fallback_fn
        self._fallback_gain = fallback_gain
        self._longest = max(map(len, vocabulary))
        self._gains_computed = 0
        steps = self._steps = {
            piece: (
                len(piece),
                piece_id,
                (piece_id,),
                _Memo(partial(self._compute_gain, piece_id)),
            )
            for piece, piece_id in vocabulary.items()
        }
        prefixes = {
            piece[:end] for piece in vocabulary for end in range(len(piece) + 1)
        }
        self._ending_in = {
            prefix: tuple(
                steps[prefix[start:]]
                for start in range(len(prefix))
                if prefix[start:] in steps
            )
            for prefix in prefixes
        }

    def segment(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield token ids as soon as no later character can change them.

        ``window`` holds the score and last piece of the best path to each boundary within the maximum piece length.
        A later piece can only start inside ``active_prefix``, the longest suffix of the input that is a prefix of some
        piece. Only the paths to those boundaries can be extended, so their common prefix is final.
        """
        suffix_matches = self._ending_in
        steps = self._steps
        neg_inf = -math.inf
        window = deque([(0.0, NO_PIECE)], maxlen=self._longest)
        pending_steps: list[_Step] = []
        active_prefix, next_commit = "", self._longest
        for character in characters:
            active_prefix += character
            while (candidates := suffix_matches.get(active_prefix)) is None:
                active_prefix = active_prefix[1:]

            best_step, best_score = None, neg_inf
            for step in candidates:
                length, _, _, gains = step
                score, previous_id = window[-length]
                score += gains[previous_id]
                if score > best_score:
                    best_step, best_score = step, score
                    if not score:
                        break
            if (
                character not in steps
                and (score := window[-1][0] + self._fallback_gain) > best_score
            ):
                best_step = (1, NO_PIECE, self._fallback(character), {})
                best_score = score
            window.append((best_score, best_step[1]))
            pending_steps.append(best_step)

            if len(pending_steps) == next_commit:
                convergence_point = _find_convergence_point(
                    pending_steps, len(active_prefix)
                )
                yield from _backtrack(convergence_point, pending_steps)
                del pending_steps[:convergence_point]
                # Back off by the length of the unconverged paths to keep the total backtracking cost linear.
                next_commit = len(pending_steps) + max(
                    self._longest, len(pending_steps)
                )
        yield from _backtrack(len(pending_steps), pending_steps)

    def _compute_gain(self, piece_id: int, previous_id: int) -> float:
        self._gains_computed += 1
        if self._gains_computed % self.REMEMBERED_GAINS == 0:
            for *_, gains in self._steps.values():
                gains.clear()
        return self._gain(previous_id, piece_id)


class _Memo(dict):
    """A dict that memoizes a function, computing each value on first lookup."""

    __slots__ = ("_function",)

    def __init__(self, function: Callable[[int], float]):
        self._function = function

    def __missing__(self, key: int) -> float:
        value = self[key] = self._function(key)
        return value


def _find_convergence_point(pending_steps: list[_Step], lookback: int) -> int:
    """Return the last boundary shared by the best paths to the latest ``lookback + 1`` boundaries."""
    heads = set(range(len(pending_steps) - lookback, len(pending_steps) + 1))
    while len(heads) > 1:
        heads.remove(latest := max(heads))
        heads.add(latest - pending_steps[latest - 1][0])
    return heads.pop()


def _backtrack(boundary: int, pending_steps: list[_Step]) -> Iterator[int]:
    reversed_ids = []
    while boundary:
        length, _, ids, _ = pending_steps[boundary - 1]
        reversed_ids += ids[::-1]
        boundary -= length
    return reversed(reversed_ids)
