"""Small test corpora. All languages and texts are synthetic, and some rows are deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nutrilake.sources.scratch import materialize

SYLLABLES = {
    "aa": "ba ko mi tu la no ka pi su do".split(),
    "bb": "sch ung ver eit rich zer ach ört wen ßig".split(),
    "cc": "eau oix ém que ill aux çon ève eur yx".split(),
}
# Column names that the operators use internally, plus names that need quoting.
CLASHING_NAMES = """doc_key row result rule host address words lines score strength predicted digest node root leader
    tokens size span spans cuts leaks items languages notices pieces start length offset sequence_id kept n_words
    unwanted count _salt a.b""".split()


@cache
def _build_vocabulary(lang: str) -> tuple[list[str], list[float]]:
    vocabulary = [
        "".join(syllables)
        for size in (1, 2, 3, 4)
        for syllables in product(SYLLABLES[lang], repeat=size)
    ]
    return vocabulary, list(
        accumulate(1 / rank for rank in range(3, len(vocabulary) + 3))
    )


def words(seed, num_words: int, lang: str = "aa") -> list[str]:
    """Sample words from the language's vocabulary using a Zipf distribution."""
    vocabulary, cum_weights = _build_vocabulary(lang)
    return random.Random(seed).choices(vocabulary, cum_weights=cum_weights, k=num_words)


def generate_prose(seed, num_words: int, lang: str = "aa") -> str:
    """Format the output of ``words`` as sentences of up to ten words."""
    sampled_words = words(seed, num_words, lang)
    return " ".join(
        " ".join(sampled_words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_parquet_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a Parquet-backed DataFrame from ``rows``, written in multiple partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return materialize(spark.createDataFrame(arrow_table).repartition(2))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("clash").alias(name) for name in CLASHING_NAMES])


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
