"""Additive model specifications: prediction = mu + one effect for each group the row belongs to."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

# Grouping column for each term. Null keys form their own group.
TERM_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "release_year",
    "week": "week_index",
}
MOVIE_USER = ("movie", "user")
FOUR_TERMS = ("movie", "user", "genres", "year")

DEFAULT_PENALTY = 5.0
FINAL_YEAR_PENALTY = 14.0


@dataclass(frozen=True)
class Effect:
    """A regularized effect, computed per group of `term` as sum(rating - mu - effects in `after`) / (count + penalty).

    The penalty shrinks the effects of small groups toward zero and leaves large groups almost unchanged.
    """

    term: str
    penalty: float
    after: tuple[Effect, ...] = ()

    def __post_init__(self) -> None:
        if self.term not in TERM_KEYS:
            raise ValueError(
                f"Unknown term {self.term!r}; choose from {', '.join(TERM_KEYS)}."
            )
        if any(dep.involves(self.term) for dep in self.after):
            raise ValueError(f"The {self.term} effect cannot be fitted after itself.")
        validate_penalty(self.penalty)

    def involves(self, term: str) -> bool:
        """Return whether this is an effect of `term` or transitively depends on one."""
        return self.term == term or any(dep.involves(term) for dep in self.after)


Recipe = tuple[Effect, ...]


def validate_penalty(penalty: float) -> float:
    if not 0 <= penalty < math.inf:
        raise ValueError(
            f"A penalty must be finite and not negative, but is {penalty}."
        )
    return penalty


def build_sequential_recipe(
    terms: Sequence[str], penalty: float | Mapping[str, float] = DEFAULT_PENALTY
) -> Recipe:
    """Build a recipe that fits each effect on the residuals of all previous ones. `penalty` is shared or per term."""
    recipe: Recipe = ()
    for term in terms:
        recipe += (
            Effect(
                term,
                float(penalty[term] if isinstance(penalty, Mapping) else penalty),
                recipe,
            ),
        )
    return recipe


def build_final_recipe(
    penalty: float = DEFAULT_PENALTY, year_penalty: float = FINAL_YEAR_PENALTY
) -> Recipe:
    """Build the published model's recipe: genres and year are both fitted on the movie + user residuals."""
    movie, user, genres = build_sequential_recipe(FOUR_TERMS[:3], penalty)
    return movie, user, genres, Effect("year", float(year_penalty), (movie, user))


def penalty_grid(start: float, stop: float, step: float = 1) -> list[float]:
    """Return penalties from `start` to `stop` inclusive, using exact arithmetic so three steps of 0.1 give 0.3."""
    exact_start, exact_stop, exact_step = (
        Fraction(str(value)) for value in (validate_penalty(start), stop, step)
    )
    if exact_step <= 0 or exact_stop < exact_start:
        raise ValueError(
            "A grid needs a positive step and an end that is not below its start."
        )
    return [
        float(exact_start + index * exact_step)
        for index in range((exact_stop - exact_start) // exact_step + 1)
    ]
