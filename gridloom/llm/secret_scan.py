"""Incrementally scan file history for credentials, processing each distinct text once per rule.

A *blob* is a text identified by its SHA-256. The *ledger* is an append-only Parquet table with one
row per scanned blob and rule version. It stores match positions, never the secrets themselves. Rows
are self-contained, so an interrupted or concurrent run leaves the ledger valid. The scan uses only
built-in DataFrame functions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    expr,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridloom.llm.tables import (
    coalesce_empty,
    quoted,
    store,
    store_with_count,
    unnest_row,
)
from gridloom.plans.joins import lookup_join, num_shuffle_partitions
from gridloom.plans.workspace import tidy
from gridloom.sources.folders import exists

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
LEDGER_SCHEMA = f"blob binary, rule_version string, spans {_SPANS_SCHEMA}"


@dataclass(frozen=True)
class SecretRule:
    """Detects a ``kind`` of secret as the leftmost, non-overlapping matches of a Java ``pattern``.

    A match is reported in full if its capture ``group`` has at least ``min_length`` characters.
    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule does, so stale findings are never reused."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Adds the documented formats of private keys, service tokens, JWTs and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule(
        "service_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)


@tidy
def scan_history(
    versions: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``keys`` of each row of ``versions`` and the ``findings`` in its ``text``.

    ``keys`` identify the text's location, such as path and commit. Only (blob, rule) pairs missing
    from the ledger are scanned and appended to it. Findings are ``(kind, start, end)`` with 0-based
    code point offsets, end exclusive, sorted by start and then by rule order. A null text is
    treated as empty and has no findings. Long texts are not split: a single task holds the whole
    text and one rule's matches in memory. Null keys and duplicate rows are preserved; other columns
    are ignored.
    """
    spark = versions.sparkSession
    key_struct = struct(*map(quoted, keys))
    texts = versions.select(
        key_struct.alias("row"), coalesce_empty("text").alias("text")
    ).withColumns({"blob": unhex(sha2("text", 256)), "place": xxhash64("row")})
    locations = store_with_count(texts.drop("text"))
    pending = store_with_count(
        _find_unscanned_blobs(locations.rows, read_ledger(spark, ledger_path), rules)
    )
    if pending.n_rows:
        # Read each blob's text from a single location, so frequent blobs do not skew the join.
        unscanned = texts.drop("row").join(pending.rows, ["blob", "place"])
        unscanned = unscanned.repartition(
            num_shuffle_partitions(spark), "blob", "place"
        )
        _scan(unscanned, rules).write.mode("append").parquet(ledger_path)

    findings = store(_collect_findings(read_ledger(spark, ledger_path), rules))
    joined = lookup_join(locations.rows, findings, ["blob"], "left", locations.n_rows)
    return unnest_row(
        joined.withColumn("findings", coalesce("findings", array())), "findings"
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger, or return an empty DataFrame if it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    schema = StructType.fromDDL(LEDGER_SCHEMA)
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def _find_unscanned_blobs(
    locations: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob that has pending rules (``due``), with one of its locations (``place``)."""
    rule_versions = [rule.version for rule in rules]
    current_entries = ledger.filter(col("rule_version").isin(rule_versions))
    scanned = current_entries.groupBy("blob").agg(
        collect_set("rule_version").alias("done")
    )
    blobs = (
        locations.groupBy("blob")
        .agg(F.min("place").alias("place"))
        .join(scanned, "blob", "left")
    )
    pending_rules = array_except(lit(rule_versions), coalesce("done", array())).alias(
        "due"
    )
    return blobs.select("blob", "place", pending_rules).filter(size("due") > 0)


def _match_lengths(rule: SecretRule) -> Column:
    """Return, per match, the lengths of the preceding gap, the match and its capture group."""

    def element_lengths(parts: Column, name: str) -> Column:
        return transform(parts, lambda part: length(part)).alias(name)

    pattern = lit(rule.pattern)
    return when(
        array_contains("due", rule.version) & col("text").rlike(rule.pattern),
        arrays_zip(
            element_lengths(split("text", rule.pattern, -1), "gap"),
            element_lengths(regexp_extract_all("text", pattern, 0), "length"),
            element_lengths(
                regexp_extract_all("text", pattern, rule.group), "group_length"
            ),
        ),
    )


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the pending (blob, rule) pairs and return their ledger rows."""
    rule_structs = (
        struct(
            lit(rule.version).alias("rule_version"),
            lit(rule.min_length).alias("min_length"),
            _match_lengths(rule).alias("matches"),
        )
        for rule in rules
    )
    matches = (
        blobs.select("blob", "due", inline(array(*rule_structs)))
        .filter(array_contains("due", col("rule_version")))
        .select("blob", "rule_version", "min_length", posexplode_outer("matches"))
        .select("blob", "rule_version", "min_length", "pos", "col.*")
        .repartition("blob", "rule_version")
        .distinct()
    )
    # A cumulative sum computes all offsets in one pass, regardless of the number of matches.
    window = Window.partitionBy("blob", "rule_version").orderBy("pos")
    with_offsets = matches.withColumn(
        "end", F.sum(expr("gap + length")).over(window).cast("int")
    )
    span = struct((col("end") - col("length")).alias("start"), "end")
    valid_spans = collect_list(when(col("group_length") >= col("min_length"), span))
    return with_offsets.groupBy("blob", "rule_version").agg(
        sort_array(valid_spans).alias("spans")
    )


def _collect_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Collect sorted findings per blob for the current rules, omitting blobs that have none."""
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    )
    spans = ledger.select(
        "blob", rule_position.cast("int").alias("rule"), inline("spans")
    )
    kinds = lit([rule.kind for rule in rules])
    findings = transform(
        sort_array(collect_set(struct("start", "rule", "end"))),
        lambda span: struct(
            element_at(kinds, span["rule"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return spans.filter(col("rule") > 0).groupBy("blob").agg(findings.alias("findings"))
