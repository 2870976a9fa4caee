"""Encode texts as token ids with a pretrained ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from textduet.llm.documents import split_batch_by_bytes

MAX_REMEMBERED_WORDS = 2_000_000

# A word's token ids are independent of its context under these normalizers, combined with a
# pre-tokenizer that keeps only the matches of this pattern, which never contain whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# The pattern above makes every digit a separate token, so a digit can serve as a word delimiter.
_WORD_END = "7"
_WORDS_PER_CALL = 64


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer and return a getter that lazily creates one encoder per Python worker."""
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        if "encoder" not in tokenizer_bc.value:
            # Each task has a single core, so disable tokenizer parallelism by default.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["definition"]
            )
        return tokenizer_bc.value["encoder"]

    return get_encoder


class TextEncoder:
    """Encodes texts using a tokenizer's JSON ``definition``, without adding special tokens.

    If the tokenizer treats words independently, each distinct word is encoded once and cached,
    which is several times faster. The token ids are the same either way.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.is_wordwise = _encodes_words_independently(json.loads(definition))
        self._forget()

    def slices(self, batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        """Split a batch with a ``text`` column into chunks to limit the memory used by :meth:`encode`."""
        return list(split_batch_by_bytes(batch, 2**23 if self.is_wordwise else 2**19))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null ``texts`` and their ``len(texts) + 1`` offsets."""
        if not self.is_wordwise:
            ids = pa.array(
                [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.uint32())
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[n_cached:])]
        )
        ids = self._word_ids.take(dict_encoded.indices[n_cached:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches to amortize per-call overhead, then split the token ids by word."""
        lines = (
            f" {_WORD_END} ".join((*batch, ""))
            for batch in batched(words.to_pylist(), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, lines)), np.uint32)
        delimiters_per_word = pc.count_substring(words, _WORD_END).to_numpy() + 1
        word_ends = np.flatnonzero(ids == self._ids(_WORD_END)[0])[
            np.cumsum(delimiters_per_word) - 1
        ]
        offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))


def _encodes_words_independently(definition: dict) -> bool:
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0] == _WORDWISE_SPLIT
        and not any(
            c.isspace() or c == _WORD_END
            for token in definition["added_tokens"]
            for c in token["content"]
        )
    )
