"""Pipeline that turns raw documents into balanced training shards using ``gridloom.llm``.

Every stage takes ``(spark, docs, sf_dir)``, processes all rows of ``docs``, and passes its columns
through unchanged, including any extra ones; only the last stage sets ``shard`` and ``slot``. Texts
are never truncated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from gridloom.llm import decontamination, language, mixing, near_duplicates, sharding
from gridloom.llm.queries import N_SHARDS, RECIPE, table
from gridloom.llm.tables import store
from gridloom.plans.workspace import scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled rows and keep the texts that match a known language.

    A text matches if its spelling scores about as well as held-out labelled texts do, even if its
    own label is null. Null texts and texts without letters are dropped, and duplicate rows get the
    same outcome. If no row has a label, no language is known and the result is empty.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, as do all null and empty texts. Null ids sort last.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null and empty texts never match. Each row is checked on its own text, including duplicate rows
    and rows with a null id.
    """
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times so that sources reach their target weights.

    Null and empty texts are dropped. A null source is treated like any other source, and duplicate
    rows are sampled identically.
    """
    return mixing.mix_documents(docs, RECIPE)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, overwriting any existing columns with those names.

    Identical texts go to the same shard, as do all null and empty texts. Duplicates are assigned
    slots that are spread apart.
    """
    return sharding.assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = table(spark, sf_dir, "documents")
    with scratch() as tables:
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
            tables.keep_only(docs)
    return docs
