"""Reference implementation of Katz backoff, written from its definition to validate the distributed model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

START = "<start>"
END = "<end>"
UNKNOWN = "<unknown>"


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers: dict[tuple, Counter] = defaultdict(Counter)
        for text in texts:
            for context, token in self._events(text):
                for start in range(order):
                    self.followers[context[start:]][token] += 1
        self.n_seen = defaultdict(Counter)
        for context, counts in self.followers.items():
            self.n_seen[len(context)].update(counts.values())
        self._totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        self._weights: dict[tuple, float] = {}

    def _events(self, text: str | None) -> list[tuple[tuple, object]]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def _discounted(self, context: tuple, count: int) -> float:
        if count > 5:
            return count - 0.01
        count_of_counts = self.n_seen[len(context)]
        try:
            cutoff_correction = 6 * count_of_counts[6] / count_of_counts[1]
            discount = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
                - cutoff_correction
            ) / (1 - cutoff_correction)
        except ZeroDivisionError:
            discount = 0
        return count * discount if 1e-12 < discount < 1 - 1e-12 else count - 0.5

    def probability(self, context: tuple, token: object) -> float:
        token_counts = self.followers.get(context)
        if not token_counts:
            return self.probability(context[1:], token) if context else 1.0
        if token in token_counts:
            return (
                self._discounted(context, token_counts[token]) / self._totals[context]
            )
        if context not in self._weights:
            leftover_mass = (
                1
                - sum(
                    self._discounted(context, count) for count in token_counts.values()
                )
                / self._totals[context]
            )
            lower_order_mass = (
                sum(
                    self.probability(context[1:], seen_token)
                    for seen_token in token_counts
                )
                if context
                else 0
            )
            self._weights[context] = leftover_mass / (1 - lower_order_mass)
        return self._weights[context] * (
            self.probability(context[1:], token) if context else 1
        )

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(context, token))
            for context, token in self._events(text)
        )
