"""Synthetic text-pair tables with rule-based labels, plus the edge-case pairs as noise.

A pair is labelled duplicate or entailment if the second text repeats words from the first, and
contradiction if it also adds 'never'. Pairs with different words are non-duplicate or neutral.
"""

from __future__ import annotations

import random

from tests.odd_rows import EDGE_CASE_TABLES

FIRST_ID = 1000

_WORDS = [
    f"{prefix}{suffix}"
    for prefix in ("bal", "cor", "dun", "fen", "gim")
    for suffix in ("ak", "el", "im", "op", "ut")
]


def get_true_label(pair_id: int, n_classes: int) -> int:
    """Return the ground-truth label of a synthetic pair."""
    return pair_id // 7 % n_classes


def _generate_pairs(
    n_pairs: int, n_classes: int, seed: int
) -> list[tuple[int, str, str, int]]:
    rng, rows = random.Random(seed), []
    for pair_id in range(FIRST_ID, FIRST_ID + n_pairs):
        words = rng.sample(_WORDS, 9)
        label = get_true_label(pair_id, n_classes)
        shared_words, other_words = words[:4], words[5:]
        second_words = (
            (other_words, shared_words)[label]
            if n_classes == 2
            else (shared_words, ["never", *shared_words], other_words)[label]
        )
        rows.append(
            (
                pair_id,
                f"The {' '.join(words[:5])}.",
                f"A {' '.join(second_words)}?",
                label,
            )
        )
    # The last pairs duplicate the texts of earlier ones. Labels stay valid because they repeat every 42 ids.
    rows[-10:] = [(pair_id + 42, *rest) for pair_id, *rest in rows[-52:-42]]
    return rows


_SYNTHETIC_ROWS = {
    "question_train": [
        (pair_id, pair_id, -pair_id, *texts, str(label))
        for pair_id, *texts, label in _generate_pairs(600, 2, seed=1)
    ],
    "question_test": [row[:3] for row in _generate_pairs(60, 2, seed=2)],
    "inference_train": [
        (*row, ("entailment", "contradiction", "neutral")[label])
        for *row, label in _generate_pairs(600, 3, seed=3)
    ],
    "inference_test": [row[:3] for row in _generate_pairs(60, 3, seed=4)],
    "entail_train": _generate_pairs(300, 2, seed=5),
    "entail_test": _generate_pairs(100, 2, seed=6),
}

LEARNABLE_TABLES = {
    name: EDGE_CASE_TABLES[name] + rows for name, rows in _SYNTHETIC_ROWS.items()
}
