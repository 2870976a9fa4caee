"""Small tables of edge-case rows. All data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import cycle
from math import inf, nan

TEXTS = [
    None,
    "",
    "   ",
    "?!...",
    "the of and",
    "A, b.",
    "  Leading and  doubled spaces ",
    "tab\tseparated\nand broken\r\n",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}line\x85next\x1cfile\N{IDEOGRAPHIC SPACE}wide",
    "zero\N{ZERO WIDTH SPACE}width cats",
    "Café crème for 2 cats 😀",
    "İstanbul ΟΔΟΣ \N{KELVIN SIGN}elvin 猫",
    "I don’t know; 'never' say NEVER",
    "He doesn't, and can't've gone nowhere''",
    'a\\b "quoted", it\'s not_so',
    "Nobody hardly knows the cats, cats and dogs",
    "The cats chase the dogs",
    "the dogs chase the cats",
    "empty_sentence",
    "cats and mice chase geese " * 120,
]

PAIRS = [
    (text, TEXTS[(i + offset) % len(TEXTS)])
    for offset in (0, 1, 2, 7, -1)
    for i, text in enumerate(TEXTS)
]
TEST_PAIRS = [*PAIRS[::3], ("unseen zebra", "unseen zebra zebra"), ("cats", "unheard")]

RAW_DUPLICATE_LABELS = [
    "1",
    "0",
    None,
    " 1 ",
    "1.0",
    "\t0.0",
    "2",
    "yes",
    "",
    "NaN",
    "1d",
    "+1",
    "0",
    "1.",
]
GOLD_LABELS = [
    "entailment",
    "contradiction",
    "neutral",
    "-",
    None,
    "Entailment",
    "contradiction ",
]
LABELS = [0, 1, 1, None, 0, -1, 2]

FILES = {
    "question_train/1.tsv": [
        "id\tqid1\tqid2\tquestion1\tquestion2\tis_duplicate",
        "1\t2\t3\tWhy?\t Because \t1",
        "1\t2\t3\tWhy?\t Because \t1",
        " \t ",
        "",
        "2\t4",
        '3\t5\t6\t"open\tb\t1.0\tsurplus',
        "id\tqid1\tqid2\tquestion1\tquestion2\tis_duplicate",
    ],
    "question_test/2.tsv": [
        "question2\tid\tid\tquestion_1",
        "b\t2147483647\t2147483648\ta",
        "c\t-2147483648\t+7\t",
    ],
    "question_test/3.tsv": ["id\tquestion1\tquestion2"],
    "inference_train/4.tsv": [
        "gold_label\tindex\tsentence1\tsentence2",
        "neutral\t+12\ta\tb",
        "\t-9223372036854775808\t\t",
        "neutral\t9223372036854775808\ta\tb",
        "neutral\t 5\ta\tb",
        "neutral\t1.0\ta\tb",
        "neutral\t\ta\tb",
        "neutral\t٣\ta\tb",
        "neutral\t7\ta",
    ],
    "inference_train/5.tsv": [
        "index\tsentence1\tsentence_2\tgold_label",
        "1\ta\tb\tneutral",
        "x",
    ],
    "entail_train/6.tsv": [
        "a\tb\tc\td\te\t",
        ".5\t1e400\t.\t99999999999999999999\t1d",
        "5.\t-3\t1\t1\tNaN",
    ],
    "entail_test/7.tsv": ["", "1\t2"],
    "elsewhere.tsv": ["sentence2\tsentence1", "a\tb"],
}

LEXICON = [
    ("cats", "cat"),
    ("cats", "cat"),
    ("cats", "catling"),
    ("cat", "feline"),
    ("dogs", None),
    ("mice", "mousy"),
    ("mice", "mouse"),
    ("Geese", "goose"),
    ("猫", "cat"),
    ("chase", "chase"),
]


def _make_question_train_rows() -> list[tuple]:
    rows = [
        (
            i,
            None if i % 11 == 5 else i % 37,
            None if i % 13 == 7 else i * 7 % 61,
            *pair,
            raw_label,
        )
        for i, (pair, raw_label) in enumerate(zip(PAIRS, cycle(RAW_DUPLICATE_LABELS)))
    ]
    return rows + [rows[17]] * 50 + rows[:5]


def _make_score_log_rows(
    predictions_by_group: dict[tuple[str, str], list[tuple]],
) -> list[tuple]:
    """Build log rows from (label, prediction, probability) entries, with repeated pair IDs, tied timestamps and duplicates."""
    midnight = datetime(2025, 3, 2, tzinfo=UTC)
    entries = [
        (*group, *entry)
        for group, predictions in predictions_by_group.items()
        for entry in predictions
    ]
    rows = [
        (i, model, dataset, i % 3, *entry, midnight + timedelta(microseconds=i % 2 - 1))
        for i, (model, dataset, *entry) in enumerate(entries)
    ]
    return rows + [rows[1]] * 20 + rows[::4]


def _make_binary_prediction(label: float | None, score: float) -> tuple:
    return label, float(score > 0.5), [1 - score, score]


_INVALID_PREDICTIONS = [
    (1.0, None, None),
    (0.0, 1.0, [nan, nan]),
    (1.0, 1.0, [0.4]),
    (0.0, 0.0, [0.5, None]),
    (nan, nan, []),
]
_SCORES = [0.0, 0.2, 0.2, 0.5, 0.5, 0.7, 0.7, 0.7, 0.9, 1.0]

BINARY_LOG = {
    ("mixed", "Training"): [
        *map(
            _make_binary_prediction,
            cycle([0.0, 1.0, 0.0, 1.0, 1.0, None, -1.0]),
            _SCORES * 2,
        ),
        *_INVALID_PREDICTIONS,
    ],
    ("mixed", "Test"): [
        *map(
            _make_binary_prediction, cycle([1.0, 0.0, 0.0]), [*_SCORES, 1.5, -0.1, inf]
        )
    ],
    ("mixed", "training"): [
        _make_binary_prediction(1.0, 0.3),
        _make_binary_prediction(0.0, 0.6),
    ],
    ("constant", "Training"): [
        _make_binary_prediction(0.0, 0.37),
        _make_binary_prediction(1.0, 0.37),
        _make_binary_prediction(0.0, 0.37),
    ],
    ("constant", "Test"): [_make_binary_prediction(None, 0.37)],
    ("negatives", "Training"): [
        _make_binary_prediction(0.0, 0.1),
        _make_binary_prediction(0.0, 0.3),
    ],
    ("positives", "Training"): [
        _make_binary_prediction(1.0, 0.8),
        _make_binary_prediction(1.0, 0.9),
    ],
    ("untrained", "Test"): [
        _make_binary_prediction(1.0, 0.8),
        _make_binary_prediction(1.0, 0.1),
    ],
    ("broken", "Test"): _INVALID_PREDICTIONS,
    ("", "Test"): [_make_binary_prediction(1.0, 0.6)],
    (' odd, "name"\\\nhere ', "Training"): [
        _make_binary_prediction(1.0, 1e-300),
        _make_binary_prediction(0.0, 0.1 + 0.2),
    ],
}
MULTICLASS_LOG = {
    ("mixed", "Training"): [
        (float(i % 3), float(i * i % 4), [0.2, 0.3, 0.5]) for i in range(14)
    ]
    + _INVALID_PREDICTIONS,
    ("mixed", "Test"): [
        (2.0, 2.0, [0.1, 0.1, 0.8]),
        (None, 1.0, [0.1, 0.8, 0.1]),
        (-1.0, 0.5, [1.0, 0.0, 0.0, 0.0]),
    ],
    ("broken", "Test"): [(1.0, None, None)],
}

EDGE_CASE_TABLES = {
    "question_train": _make_question_train_rows(),
    "question_test": [(i, *pair) for i, pair in enumerate(TEST_PAIRS)],
    "inference_train": [
        (i - 10, *pair, gold_label)
        for i, (pair, gold_label) in enumerate(zip(PAIRS, cycle(GOLD_LABELS)))
    ],
    "inference_test": [(i, *pair) for i, pair in enumerate(TEST_PAIRS)],
    "entail_train": [
        (i, *pair, label) for i, (pair, label) in enumerate(zip(PAIRS, cycle(LABELS)))
    ],
    "entail_test": [
        (i, *pair, label)
        for i, (pair, label) in enumerate(zip(TEST_PAIRS, cycle(LABELS)))
    ],
    "tsv_lines": [
        (100 * file_no + line_no, name, line_no, line)
        for file_no, (name, lines) in enumerate(FILES.items())
        for line_no, line in reversed(list(enumerate(lines, start=1 + file_no % 2)))
    ],
    "binary_scores": _make_score_log_rows(BINARY_LOG),
    "class_scores": _make_score_log_rows(MULTICLASS_LOG),
    "lemma_lexicon": LEXICON,
}
