"""Compression-based language identification.

Each language gets a zstandard raw-content dictionary of concatenated snippets from its labelled texts. A
text compresses best against the dictionary of its own language. When the runner-up is nearly as
good, the text is labelled undetermined. Case, ASCII digits and ASCII punctuation are ignored.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, coalesce, col, dense_rank, get, lit, when

from textduet.llm.documents import text_or_empty

UNDETERMINED = "und"
SNIPPET_BYTES = 256
SNIPPETS_PER_LANGUAGE = 512
MAX_LANGUAGES = 512
MIN_MARGIN = 0.02
COMPRESSION_LEVEL = 6

# Compress in chunks, since a long text would soon match against itself rather than the dictionary.
_CHUNK_BYTES = 4096
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def fit_dictionaries(
    labelled_docs: DataFrame,
    n_snippets: int = SNIPPETS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from its ``n_snippets`` distinct snippets with the lowest hashes.

    The sample is unaffected by partitioning, row order and duplicates. Rows without ``lang`` or text are
    ignored. To bound the model size, more than ``max_languages`` languages raise ``ValueError``.
    """
    texts = labelled_docs.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    if texts.select("lang").distinct().count() > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")

    def sample_partition_snippets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        snippets_by_lang: dict[str, set[bytes]] = defaultdict(set)
        for batch in batches:
            for lang, text in zip(
                batch["lang"].to_pylist(), _normalize_texts(batch["text"])
            ):
                snippets_by_lang[lang].update(_split_into_chunks(text, SNIPPET_BYTES))
            for lang, snippets in snippets_by_lang.items():
                snippets_by_lang[lang] = set(
                    heapq.nsmallest(n_snippets, snippets, key=_hash_snippet)
                )
        for lang, snippets in snippets_by_lang.items():
            if snippets:
                yield pa.RecordBatch.from_pylist(
                    [
                        {"lang": lang, "draw": _hash_snippet(s), "snippet": s}
                        for s in snippets
                    ]
                )

    hash_rank = dense_rank().over(Window.partitionBy("lang").orderBy("draw", "snippet"))
    sampled_snippets = (
        texts.mapInArrow(
            sample_partition_snippets, "lang string, draw long, snippet binary"
        )
        .distinct()
        .withColumn("place", hash_rank)
        .filter(col("place") <= n_snippets)
    )
    dictionaries: dict[str, bytes] = defaultdict(bytes)
    for lang, _, snippet in sorted(
        sampled_snippets.select("lang", "place", "snippet").collect()
    ):
        dictionaries[lang] += snippet
    return dict(dictionaries)


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Identify the language of each full text, returning one row per input row.

    ``best_lang`` gives the smallest compressed size, with ties broken alphabetically. ``margin`` is the
    fraction of bytes it saves over the runner-up (1 if there is none), and ``score`` is a confidence
    from 0 to 1. ``lang`` is ``best_lang``, or 'und' if the margin is below ``min_margin``. If a text has
    no letters or there are no dictionaries, both language columns are 'und' and margin and score are 0.
    """
    languages = sorted(dictionaries)
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    @arrow_udf("best int, margin double, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(content, compression_level)
            for content in broadcast_dictionaries.value or [b""]
        ]
        for texts in batches:
            compressed_sizes = np.zeros((len(texts), len(compressors)))
            chunked_texts = [
                _split_into_chunks(text, _CHUNK_BYTES)
                for text in _normalize_texts(texts)
            ]
            for i, compressor in enumerate(compressors):
                compressed_sizes[:, i] = [
                    sum(map(len, map(compressor.compress, chunks)))
                    for chunks in chunked_texts
                ]
            yield pa.StructArray.from_arrays(
                _select_best_language(compressed_sizes),
                names=["best", "margin", "score"],
            )

    is_classifiable = text_or_empty().rlike(r"\p{L}") & lit(bool(languages))
    predictions = docs.select(
        "doc_id",
        when(is_classifiable, predict_language(text_or_empty())).alias("result"),
    )
    best_lang = get(lit(languages or [UNDETERMINED]), col("result.best"))
    return predictions.select(
        "doc_id",
        when(col("result.margin") >= min_margin, best_lang)
        .otherwise(UNDETERMINED)
        .alias("lang"),
        coalesce(best_lang, lit(UNDETERMINED)).alias("best_lang"),
        coalesce("result.margin", lit(0.0)).alias("margin"),
        coalesce("result.score", lit(0.0)).alias("score"),
    )


def _normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    for text in pc.utf8_lower(texts).cast(pa.binary()):
        yield b" ".join([b"", *text.as_py().translate(_NON_LETTERS_TO_SPACES).split()])


def _split_into_chunks(text: bytes, chunk_size: int) -> list[bytes]:
    return [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]


def _hash_snippet(snippet: bytes) -> int:
    return xxhash.xxh3_64_intdigest(snippet) >> 1


def _build_compressor(
    content: bytes, compression_level: int
) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=compression_level)
    return zstandard.ZstdCompressor(
        level=compression_level,
        dict_data=dictionary,
        write_content_size=False,
        write_dict_id=False,
    )


def _select_best_language(compressed_sizes: np.ndarray) -> list[np.ndarray]:
    """Return each row's argmin, margin and posterior, assuming that every byte saved doubles the odds."""
    sorted_sizes = np.sort(compressed_sizes, axis=1)
    runner_up_size = sorted_sizes[:, 1] if compressed_sizes.shape[1] > 1 else np.inf
    margin = 1 - sorted_sizes[:, 0] / np.maximum(runner_up_size, 1)
    return [
        compressed_sizes.argmin(axis=1).astype(np.int32),
        margin,
        1 / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1),
    ]
