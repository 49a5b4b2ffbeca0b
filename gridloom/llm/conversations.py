"""Repair conversations into an optional system turn followed by pairs of user and assistant turns.

Faults are detected with aggregations over digests rather than full texts. The turns are then sorted
and split into *segments* of bounded length, each repaired by ``role_parser`` within one task. Most
conversations are a single segment. For longer ones, every segment is first parsed from each possible
stack head, and these small summaries determine each segment's entry and exit state. The texts are
joined back to the repaired turns in the last step.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    expr,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from gridloom.functions.numeric import coalesce_zero
from gridloom.llm.buffers import Batches, as_arrow_mapper, iter_rows
from gridloom.llm.role_parser import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    ROLES,
    START_STATE,
    TRUNCATED,
    EditCosts,
    RoleParser,
    Token,
    StackHead,
)
from gridloom.llm.tables import attach, coalesce_empty, store, store_with_count
from gridloom.plans.joins import lookup_join
from gridloom.plans.workspace import scratch

# Allowed pairs of consecutive roles, identified by their first letters.
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = [".", "!", "?"]
# Short conversations have few distinct token sequences, so each task caches this many parse results.
_CACHE_SIZE = 256
_ROUTE_SCHEMA = (
    "segment bigint, entry int, exit int, first_turn bigint, preceding string"
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations and a per-conversation report.

    ``turns`` has ``(conv_id, turn, role, text, edit, source_turn)``, numbered consecutively from 0.
    ``report`` has ``conv_id``; counts of ``gaps`` in the turn numbers, of ``blank``, ``duplicate``
    and ``truncated`` rows, and of ``illegal`` role transitions; and the ``cost`` and ``audit`` of
    the repair. The audit string has one letter per edit: Keep, Rerole, Delete or Insert.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    rows: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 2**12
) -> RepairResult:
    """Apply minimum-cost edits to ``(conv_id, turn, role, text)`` rows; the smallest audit breaks ties.

    Rows are ordered by turn (nulls first), then role, then full text. Only a row's first matching
    fault counts: blank if it has only whitespace, duplicate if an earlier row has the same role and
    text, and truncated if it lacks a sentence terminator. Blank and duplicate rows, including exact
    copies, are always deleted. Roles are identified by their first letter. Inserted turns are empty.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Texts of any length stay in the JVM. ``gaps`` is null on 64-bit overflow. Other columns are ignored.
    """
    if segment_rows < 1:
        raise ValueError(f"segment_rows must be at least 1, got {segment_rows}")
    non_null_cols = (coalesce_empty(name).alias(name) for name in ("role", "text"))
    rows = rows.select("conv_id", col("turn").cast("bigint"), *non_null_cols)
    rows = rows.withColumn("digest", _hash_columns("conv_id", "role", "text"))
    parser = RoleParser(costs)
    with scratch() as tables:
        flagged = _deduplicate_and_flag_faults(rows)
        segments = store(_split_into_segments(_sort_turns(flagged, rows), segment_rows))
        routed = attach(
            segments,
            store_with_count(_route_segments(segments, parser)),
            ["segment"],
            "left",
        )
        edited = store(_edit(routed, parser))
        result = RepairResult(
            store(_build_repaired_turns(edited, rows)),
            _build_report(edited, flagged, costs),
        )
        tables.keep_only(result.turns, result.report)
    return result


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the hex ``sha256`` of the ``role:text`` lines of each ``conv_id`` in repaired turns.

    SHA-256 has no partial aggregation, so each conversation streams through one task, batch by batch.
    """

    def hash_conversations(batches: Batches) -> Iterator[tuple]:
        for conv_id, lines in groupby(iter_rows(batches), key=lambda row: row[0]):
            hasher = hashlib.sha256(next(lines)[1])
            for _, line in lines:
                hasher.update(b"\n" + line)
            yield conv_id, hasher.hexdigest()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    lines = ordered.select(
        "conv_id", concat_ws(":", "role", "text").cast("binary").alias("line")
    )
    schema = f"{_conv_id_ddl(turns)}, sha256 string"
    return lines.mapInArrow(as_arrow_mapper(hash_conversations, schema), schema)


def _hash_columns(*columns: str) -> Column:
    """Return a 128-bit hash of the given columns."""
    return unhex(left(sha2(to_json(struct(*columns)), 256), lit(32)))


def _conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to make a null-safe join key."""
    return struct("conv_id").alias("conversation")


def _conv_id_ddl(rows: DataFrame) -> str:
    return rows.select("conv_id").schema.toNullable().toDDL()


def _deduplicate_and_flag_faults(rows: DataFrame) -> DataFrame:
    """Return distinct rows without texts, with a count of ``copies`` and the first copy's ``fault``."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(~last_char.isin(_SENTENCE_TERMINATORS), TRUNCATED)
        .alias("fault")
    )
    grouped = rows.groupBy("conv_id", "turn", "role", "digest", fault)
    distinct = store(grouped.agg(count("*").alias("copies")))

    # min() skips nulls; wrapping the turn in a struct makes null sort first instead.
    turn = struct("turn")
    digest_stats = distinct.groupBy("digest").agg(
        F.min(turn).alias("first"), count("*").alias("n")
    )
    joined = attach(
        distinct,
        store_with_count(digest_stats.filter(col("n") > 1)),
        ["digest"],
        "left",
    )
    is_duplicate = (turn > col("first")) & ~col("fault").eqNullSafe(BLANK)
    return joined.withColumn(
        "fault", when(is_duplicate, DUPLICATE).otherwise(col("fault"))
    )


def _sort_turns(flagged: DataFrame, rows: DataFrame) -> DataFrame:
    """Sort the flagged rows. Texts are joined only to break ties on turn and role."""
    sort_cols = ["conv_id", "turn", "role"]
    sort_key_hash = xxhash64(*sort_cols).alias("slot")
    tied_keys = store_with_count(
        flagged.groupBy(sort_key_hash).count().filter("count > 1").select("slot")
    )
    if not tied_keys.n_rows:
        return flagged.orderBy(*sort_cols)
    tied_rows = attach(
        rows.select(sort_key_hash, "digest", "text"), tied_keys, ["slot"], "left_semi"
    )
    texts = store(tied_rows.drop("slot").dropDuplicates(["digest"]))
    return lookup_join(flagged, texts, ["digest"], "left").orderBy(*sort_cols, "text")


def _split_into_segments(ordered: DataFrame, segment_rows: int) -> DataFrame:
    """Return ``(conv_id, segment, rows)``. Segment ids are unique and increase within a conversation."""
    with_ids = ordered.withColumn("place", monotonically_increasing_id())
    row = struct("place", "turn", "role", "digest", "fault", "copies")
    grouped = with_ids.groupBy(
        "conv_id", expr(f"place div {segment_rows}").alias("stretch")
    )
    rows = sort_array(collect_list(row)).alias("rows")
    return grouped.agg(F.min("place").alias("segment"), rows).drop("stretch")


def _to_tokens(rows: list[dict]) -> tuple[Token, ...]:
    return tuple((row["role"][:1], row["fault"]) for row in rows)


def _route_segments(segments: DataFrame, parser: RoleParser) -> DataFrame:
    """Find the optimal entry state, exit state and first turn per segment of multi-segment conversations."""

    def compute_transitions(batches: Batches) -> Iterator[tuple]:
        by_audit = attrgetter("audit")
        for first_segment, segment, is_last, rows in iter_rows(batches):
            tokens = _to_tokens(rows)
            transitions = [
                (entry_state, head.node.state, head.cost, len(head.roles))
                for entry_state in (
                    [START_STATE] if segment == first_segment else parser.resting_states
                )
                for head in sorted(
                    parser.parse(tokens, entry_state, is_last).values(), key=by_audit
                )
            ]
            yield first_segment, segment, tokens[-1][0], transitions

    def select_routes(batches: Batches) -> Iterator[tuple]:
        for _, group in groupby(iter_rows(batches), key=lambda row: row[0]):
            yield from _min_cost_route([row[1:] for row in group])

    bounds = F.min("segment").alias("first"), F.max("segment").alias("last")
    multi_segment = store_with_count(
        segments.groupBy(_conversation_key()).agg(*bounds).filter("first < last")
    )
    to_route = attach(
        segments.select(_conversation_key(), "segment", "rows"),
        multi_segment,
        ["conversation"],
    )
    schema = "first bigint, segment bigint, last_role string, ways array<array<bigint>>"
    to_route = to_route.selectExpr(
        "first", "segment", "segment = last AS is_last", "rows"
    )
    segment_transitions = to_route.mapInArrow(
        as_arrow_mapper(compute_transitions, schema), schema
    )
    ordered = segment_transitions.repartition("first").sortWithinPartitions(
        "first", "segment"
    )
    return ordered.mapInArrow(
        as_arrow_mapper(select_routes, _ROUTE_SCHEMA), _ROUTE_SCHEMA
    )


def _min_cost_route(segments: list[tuple]) -> Iterator[tuple]:
    """Find the minimum-cost path, choosing one ``(entry, exit, cost, n_turns)`` transition per segment.

    Transitions must be sorted by audit within each entry state, because the first one wins ties.
    """
    best_by_segment: list[dict[int, tuple]] = []
    cost_from = {transition[1]: 0 for transition in segments[-1][2]}
    for _, _, transitions in reversed(segments):
        cost_after, cost_from, best = cost_from, {}, {}
        for entry_state, exit_state, cost, n_turns in transitions:
            if cost + cost_after[exit_state] < cost_from.get(entry_state, math.inf):
                cost_from[entry_state], best[entry_state] = cost + cost_after[
                    exit_state
                ], (exit_state, n_turns)
        best_by_segment.append(best)

    entry_state = START_STATE
    first_turn = 0
    prev_role = None
    for segment, last_role, _ in segments:
        exit_state, n_turns = best_by_segment.pop()[entry_state]
        yield segment, entry_state, (
            exit_state if best_by_segment else None
        ), first_turn, prev_role
        entry_state = exit_state
        first_turn = first_turn + n_turns
        prev_role = last_role


def _edit(routed: DataFrame, parser: RoleParser) -> DataFrame:
    """Repair each segment, returning its ``illegal`` transition count, ``cost``, ``audit`` and ``turns``."""

    def repair_segments(batches: Batches) -> Iterator[tuple]:
        cached_parse = lru_cache(_CACHE_SIZE)(parser.parse)
        for (
            segment,
            conv_id,
            rows,
            entry_state,
            exit_state,
            first_turn,
            prev_role,
        ) in iter_rows(batches):
            tokens = _to_tokens(rows)
            heads = cached_parse(tokens, entry_state or START_STATE, exit_state is None)
            head = min(heads.values()) if exit_state is None else heads[exit_state]
            initials = [prev_role] * (prev_role is not None) + [
                initial for initial, _ in tokens
            ]
            n_illegal = sum(
                pair not in _VALID_ROLE_TRANSITIONS for pair in pairwise(initials)
            )
            yield conv_id, segment, n_illegal, head.cost, *_apply_edits(
                head, rows, first_turn or 0
            )

    schema = (
        f"{_conv_id_ddl(routed)}, segment bigint, illegal bigint, cost bigint, audit string, "
        "turns array<struct<turn: bigint, role: string, edit: string, source_turn: bigint, "
        "digest: binary>>"
    )
    return routed.mapInArrow(as_arrow_mapper(repair_segments, schema), schema)


def _apply_edits(
    head: StackHead, rows: list[dict], first_turn: int
) -> tuple[str, list[tuple]]:
    """Return the audit, with a deletion added for each extra copy of a row, and the resulting turns."""
    audit = []
    turns = []
    remaining_rows = iter(rows)
    initials = iter(head.roles)
    for edit in head.audit:
        row = {} if edit == INSERT else next(remaining_rows)
        audit.append(edit + DELETE * (row.get("copies", 1) - 1))
        if edit != DELETE:
            initial = next(initials)
            role = row["role"] if edit == KEEP else ROLES[initial]
            turns.append(
                (
                    first_turn + len(turns),
                    role,
                    edit,
                    row.get("turn"),
                    row.get("digest"),
                )
            )
    return "".join(audit), turns


def _build_repaired_turns(edited: DataFrame, rows: DataFrame) -> DataFrame:
    turns = edited.select("conv_id", inline("turns"))
    texts = rows.select("digest", "text").dropDuplicates(["digest"])
    inserted = turns.filter(col("edit") == INSERT).withColumn("text", lit(""))
    with_texts = turns.join(texts.hint("merge"), "digest").unionByName(inserted)
    return with_texts.select("conv_id", "turn", "role", "text", "edit", "source_turn")


def _build_report(edited: DataFrame, flagged: DataFrame, costs: EditCosts) -> DataFrame:
    def has_fault(fault: str) -> Column:
        return col("fault").eqNullSafe(fault).cast("bigint")

    n_repeats = col("copies") - 1
    turn_span = F.max("turn").cast("decimal(20, 0)") - F.min("turn") + 1
    fault_counts = flagged.groupBy(_conversation_key()).agg(
        coalesce_zero(turn_span - count_distinct("turn"))
        .try_cast("bigint")
        .alias("gaps"),
        F.sum(has_fault(BLANK) * col("copies")).alias(BLANK),
        F.sum(has_fault(DUPLICATE) + (1 - has_fault(BLANK)) * n_repeats).alias(
            DUPLICATE
        ),
        F.sum(has_fault(TRUNCATED)).alias(TRUNCATED),
        F.sum(n_repeats).alias("n_repeats"),
    )
    audits = sort_array(collect_list(struct("segment", "audit")))["audit"]
    totals = (F.sum(name).alias(name) for name in ("illegal", "cost"))
    edits = edited.groupBy(_conversation_key()).agg(
        *totals, array_join(audits, "").alias("audit")
    )
    # Exact copies are removed before parsing. Each adds a deletion and an illegal same-role transition.
    return fault_counts.join(edits.hint("merge"), "conversation").select(
        "conversation.conv_id",
        "gaps",
        BLANK,
        DUPLICATE,
        TRUNCATED,
        (col("illegal") + col("n_repeats")).alias("illegal"),
        (col("cost") + col("n_repeats") * costs.delete).alias("cost"),
        "audit",
    )
