"""Compression-based language identification.

Each language has a raw-content zstandard dictionary of its characteristic words. A document is
compressed with every dictionary and assigned the language that gives the smallest output.
Low-margin predictions are rejected.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm.batches import map_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
# In lower-cased text, words are separated by all ASCII characters other than letters.
_WORD_PATTERN = r"[^\x00-\x60\x7B-\x7F]{1,24}"
_SEPARATORS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
# Compress in chunks, or a long text would mostly match itself instead of the dictionary.
_CHUNK_BYTES = 2048
# Without this padding, barely compressible chunks are stored uncompressed, hiding small gains.
_COMPRESSIBLE_TAIL = bytes(64)


def train_dictionaries(
    labelled_df: DataFrame, sample_size: int = 1000, dictionary_words: int = 8192
) -> dict[str, bytes]:
    """Train one dictionary per ``lang`` from labelled ``text``, most frequent language first.

    Document frequencies come from a hash-based sample of about ``sample_size`` distinct texts per
    language. A dictionary holds up to ``dictionary_words`` of the most frequent words, excluding
    those at least twice as frequent in another language, such as words from quoted boilerplate.

    Rows with a null language or no letters are ignored. Raises ``ValueError`` for more than
    ``MAX_LANGUAGES`` languages, because every task holds all dictionaries in memory.
    """
    texts = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select(
        "lang",
        "text",
        (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53).alias("draw"),
    )
    counts_df = texts.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    counts = (
        counts_df.orderBy(F.desc("texts"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
    )
    if counts.num_rows > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("share"), F.length("word"), "word"
    )
    contents = (
        texts.join(
            F.broadcast(labelled_df.sparkSession.createDataFrame(counts)), "lang"
        )
        .filter(F.col("draw") * F.col("texts") <= sample_size)
        .distinct()
        .withColumn("word", F.explode(words))
        .groupBy("lang", "texts", "word")
        .agg(F.expr(f"count(*) / (least(texts, {sample_size}) + 10) AS share"))
        .withColumn("highest", F.max("share").over(Window.partitionBy("word")))
        .filter("2 * share > highest")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= dictionary_words)
        .groupBy("lang")
        # Put frequent words last: matches near the end of a dictionary are cheaper to encode.
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, word)), false).word, ' ')"
            )
        )
    )
    words_by_lang = dict(contents.collect())
    return {
        lang: f" {words_by_lang.get(lang, '')} ".encode()
        for lang in counts["lang"].to_pylist()
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    text: str = "text",
    min_margin: float = 0.005,
) -> DataFrame:
    """Add ``lang_pred``, ``lang_margin`` and ``lang_accepted``, based only on each row's full text.

    The margin, from 0 to 1, is the fraction of bytes the best dictionary saves over the second
    best. A prediction is accepted if its margin is at least ``min_margin``. Ties resolve to the
    earlier dictionary and are rejected. With a single language, the margin is 1.

    If the text is null or has no letters, or there are no dictionaries, the prediction is ``und``
    with margin 0 and is rejected. Duplicate rows are preserved, and empty input returns no rows.
    """
    dictionaries = dict(dictionaries)

    def build_predictor():
        compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        return lambda texts: _predict_languages(texts, compressors)

    prediction = map_texts(text, build_predictor, "lang string, margin double")
    predicted_df = documents.withColumns(
        {"lang_pred": prediction.lang, "lang_margin": prediction.margin}
    )
    margin = F.col("lang_margin")
    return predicted_df.withColumn(
        "lang_accepted", (margin > 0) & (margin >= min_margin)
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=_CHUNK_BYTES, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_languages(
    texts: pa.Array, compressors: dict[str, zstandard.ZstdCompressor]
) -> pa.Array:
    has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_pylist()
    predictions = [
        (
            _classify_text(text, compressors)
            if has_letter and compressors
            else (UNDETERMINED, 0.0)
        )
        for text, has_letter in zip(
            pc.utf8_lower(texts).cast(pa.binary()).to_pylist(), has_letters
        )
    ]
    return pa.array(
        predictions, pa.struct({"lang": pa.string(), "margin": pa.float64()})
    )


def _classify_text(
    text: bytes, compressors: dict[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    words = b" %b " % b" ".join(text.translate(_SEPARATORS_TO_SPACES).split())
    starts = range(0, len(words), _CHUNK_BYTES)
    chunks = [
        words[start : start + _CHUNK_BYTES] + _COMPRESSIBLE_TAIL for start in starts
    ]
    sizes = {
        lang: sum(len(compressor.compress(chunk)) for chunk in chunks)
        for lang, compressor in compressors.items()
    }
    best_size, second_best_size, *_ = *sorted(sizes.values()), math.inf
    return min(sizes, key=sizes.get), 1 - best_size / second_best_size
