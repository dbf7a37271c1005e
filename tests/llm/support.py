"""Test helpers and synthetic documents, including edge cases that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "tu", "ra", "so", "vi"],
    "bb": ["schü", "berg", "heit", "pfa", "zwö", "ung", "dorf", "kei"],
    "cc": ["qué", "eau", "çon", "oix", "jeu", "plè", "gny", "aux"],
}
# Names that collide with the operators' intermediate and output columns, or that need quoting.
CLASHING_NAMES = (
    "key",
    "node",
    "range",
    "path",
    "group",
    "rank",
    "row",
    "item",
    "position",
    "size",
    "count",
    "length",
    "start",
    "sketch",
    "ids",
    "shard",
    "slot",
    "part",
    "cell",
    "score",
    "quality_score",
    "lang_pred",
    "pii_spans",
    "is_twin",
    "_hash",
    "_salt",
    "_0",
    "a.b",
    "with space",
)


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \n\t\x0b\x0c\r "),
    (903, "x"),
    (904, "12 345 !?"),
    (
        905,
        "Ünï 😀 中文 a\x00b \u00a0 \u2003c▁d \ufffd <|endoftext|> </s>  two  spaces \n\n it's",
    ),
    (906, generate_text(906, 30_000)),
    (907, "a" * 20_000),
    (908, generate_text(908)),
    (908, generate_text(908)),
    (908, generate_text(909)),
    (None, generate_text(910)),
    (None, None),
]


def table(
    spark, rows, schema: str = "doc_id long, text string", num_partitions: int = 3
):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(num_partitions)


def with_clashing_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def get_preserved_columns(result_df) -> set[str]:
    """Return the names of the clashing columns that still hold their original value."""
    return {
        name for name, value in result_df.first().asDict().items() if value == "extra"
    }
