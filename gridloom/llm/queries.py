"""Queries that run the corpus operators with production parameters on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from gridloom.llm import (
    decontamination,
    kneser_ney,
    language,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    secret_scan,
    sharding,
    simhash,
    site_templates,
    token_records,
)
from gridloom.llm.tables import attach, coalesce_empty, store, store_with_count
from gridloom.plans.workspace import new_temp_path, tidy

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
N_SHARDS = 16
RECIPE = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3, n_shards=N_SHARDS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for word substitutions."""
    documents, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(documents, benchmark)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.train_language_model(documents.filter(~col("held_out")))
    predictions = language.identify_language(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records and read back each record's offset, length and CRC."""
    path = output_dir or new_temp_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_records.write_records(
        table(spark, data_dir, "documents"), path, tokenizer_path, END_ID
    )
    records = token_records.read_records(token_records.read_index(spark, path), path)
    n_tokens = expr("octet_length(ids) div 4").alias("n_tokens")
    return records.select("doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = site_templates.extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, labelling each cluster with its smallest id."""
    return near_duplicates.duplicate_classes(table(spark, data_dir, "documents"))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Return per-document counts and a digest of base-rule findings, plus spans for all rules."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    documents = table(spark, data_dir, "documents")
    return secret_scan.scan_history(
        documents, ledger_path or new_temp_path(spark, "ledger")
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


@tidy
def perplexity_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on those labelled high-quality and not toxic."""
    documents, labels = (
        table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_trusted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    trusted_ids = store_with_count(
        labels.filter(is_trusted).select("doc_id").distinct()
    )
    model = kneser_ney.train_ngram_model(
        attach(documents, trusted_ids, ["doc_id"], "left_semi")
    )
    return quality.rate_quality(documents, model)


@tidy
def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours (excluding self) of embeddings with an id divisible by 100."""
    embeddings = table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, k=10)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    document_stats = table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(coalesce_empty("text")).alias("text_crc32"),
        sharding.text_digest().alias("digest"),
    )
    assignments = sharding.assign_shards(
        store(document_stats), N_SHARDS, col("digest"), col("size")
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


@tidy
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the blocks of the weighted mix."""
    mix = mixing.plan_mix(table(spark, data_dir, "documents"), RECIPE)
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its component's smallest id, at Hamming radius 3."""
    components = simhash.link_fingerprints(
        simhash.compute_fingerprints(table(spark, data_dir, "documents"))
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
