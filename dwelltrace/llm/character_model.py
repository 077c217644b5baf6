"""Two character Markov chains that tell random strings from ordinary identifiers.

Both training and scoring use built-in functions only. The model is one table of 67 by 67
log-likelihood ratios, which becomes a constant of the plan.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.arrays import at, bind

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(_CHAR_CLASSES)

# State 0 stands for the start of a string, and for any character outside the alphabet.
_CHAR_CLASS_BY_STATE = ["", *(kind for kind in _CHAR_CLASSES for _ in kind)]
_NUM_STATES = len(_CHAR_CLASS_BY_STATE)
_BACKOFF_WEIGHT = 0.1


@dataclass(frozen=True)
class CharacterModel:
    """Per step from one character to the next, how much likelier it is in a random string."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> CharacterModel:
        """Count the steps of each `sample` by `is_random`.

        Rows with a null in either are left out. Without samples of both classes the model has no
        opinion, and every string scores 0.
        """
        steps = samples.where(F.col("is_random").isNotNull()).select(
            "is_random", F.explode(_steps(F.col("sample"))).alias("step")
        )
        counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
        for is_random, step, count in (
            steps.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][step] = count
        if not all(counts.values()):
            return cls((0.0,) * _NUM_STATES**2)
        chances = zip(
            _estimate_transition_probs(counts[True]),
            _estimate_transition_probs(counts[False]),
        )
        return cls(tuple(math.log(random / ordinary) for random, ordinary in chances))

    def score(self, candidate: Column) -> Column:
        """The log-likelihood ratio per character of a string that is not empty."""
        listed = F.lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios))
        table = F.split(listed, ",").cast("array<double>")
        total = F.aggregate(
            _steps(candidate), F.lit(0.0), lambda so_far, s: so_far + table[s]
        )
        return total / F.length(candidate)


def _steps(text: Column) -> Column:
    """For each character, its place in a table of previous state by own state."""
    states = F.transform(
        F.split(text, ""), lambda letter: F.instr(F.lit(ALPHABET), letter)
    )
    steps = bind(
        states,
        lambda all_: F.transform(all_, lambda s, i: at(all_, i - 1) * _NUM_STATES + s),
    )
    return F.when(text != "", steps)


def _estimate_transition_probs(counts: Mapping[int, int]) -> list[float]:
    """The chance of each step, blended with that of a step between such kinds of character."""
    from_state = Counter()
    from_kind = Counter()
    between_kinds = Counter()
    for step, count in counts.items():
        before, after = divmod(step, _NUM_STATES)
        from_state[before] += count
        from_kind[_CHAR_CLASS_BY_STATE[before]] += count
        between_kinds[
            _CHAR_CLASS_BY_STATE[before], _CHAR_CLASS_BY_STATE[after]
        ] += count

    def chance(step: int) -> float:
        before, after = divmod(step, _NUM_STATES)
        source = _CHAR_CLASS_BY_STATE[before]
        target = _CHAR_CLASS_BY_STATE[after]
        coarse = (between_kinds[source, target] + 1) / (
            from_kind[source] + len(_CHAR_CLASSES) + 1
        )
        coarse /= len(target) or 1
        fine = (counts.get(step, 0) + _NUM_STATES * coarse) / (
            from_state[before] + _NUM_STATES
        )
        return (1 - _BACKOFF_WEIGHT) * fine + _BACKOFF_WEIGHT * coarse

    return [chance(step) for step in range(_NUM_STATES**2)]
