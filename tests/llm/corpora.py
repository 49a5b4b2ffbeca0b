"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridloom.llm.queries import TABLES
from gridloom.plans.workspace import create_local_frame

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row doc draw digest group size shard slot score lang_pred words seed block blob place node "
    "label file offset page host vector list times fit fingerprint segment _bucket a.b"
).split()

SYLLABLES = {
    "xa": "ka ki ku mo no ra ri shi to yu".split(),
    "xb": "bör gen hüt lich ung zei sch pf eck ört".split(),
    "xc": "да не ско ви жи лу ро ще бы ой".split(),
}


def words(count: int, seed: int, language: str = "xa") -> list[str]:
    rng = random.Random(f"{language}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, language: str = "xa") -> str:
    return " ".join(words(count, seed, language))


def replace_words(
    tokens: list[str], positions: Iterable[int], prefix: str = "z"
) -> str:
    """Join the tokens into a text, substituting a placeholder word at each given position."""
    positions = set(positions)
    return " ".join(
        f"{prefix}x{i}" if i in positions else word for i, word in enumerate(tokens)
    )


def make_table_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_frame(spark, rows, TABLES[table])


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_table_df(
        spark, "documents", [(n, t, "xa", "web", 0) for n, t in enumerate(texts)]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CLASHING_NAMES))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
