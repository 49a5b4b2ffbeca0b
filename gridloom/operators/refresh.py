"""Incrementally refresh a sparse matrix product when its operands change."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, when

from gridloom.functions.numeric import coalesce_zero
from gridloom.operators.algebra import masked_product, product_terms
from gridloom.operators.cells import drop_zeros
from gridloom.plans.joins import lookup_join
from gridloom.plans.sizes import fits_broadcast
from gridloom.plans.workspace import materialize


@dataclass(frozen=True)
class History:
    """A log of valid ``writes`` to a matrix. Writes before ``cutoff`` define the old version."""

    writes: DataFrame
    cutoff: datetime

    def cells(self) -> DataFrame:
        """Return ``(i, j, old_v, new_v)``, with ``old_v`` 0 if no write precedes the cutoff."""
        is_before_cutoff = col("written_at") < self.cutoff
        return self.writes.groupBy("i", "j").agg(
            coalesce_zero(max_by("v", when(is_before_cutoff, col("write_id")))).alias(
                "old_v"
            ),
            max_by("v", "write_id").alias("new_v"),
        )

    def version(self, value_col: str) -> DataFrame:
        """Return the non-zero cells of the old (``old_v``) or new (``new_v``) version."""
        return drop_zeros(self.cells().select("i", "j", col(value_col).alias("v")))

    def within(self, keys: DataFrame) -> Self:
        """Filter the history to the given rows ``i``, columns ``j`` or cells before aggregation."""
        writes = lookup_join(self.writes, keys.distinct(), keys.columns, "left_semi")
        return replace(self, writes=writes)

    def recent(self) -> DataFrame:
        """Return the coordinates ``(i, j)`` of the writes that are not part of the old version."""
        recent_writes = self.writes.filter(
            isnull("written_at") | (col("written_at") >= self.cutoff)
        )
        return materialize(recent_writes.select("i", "j"))

    def changes(self) -> DataFrame:
        """Return the changed cells with their new value, which may be 0."""
        return materialize(
            self.cells().filter("old_v != new_v").selectExpr("i", "j", "new_v AS v")
        )

    def merged(self) -> "History":
        """Return this history with ``cells`` materialized, to avoid rescanning the write log."""
        return _MergedHistory(materialize(self.cells()), self.cutoff)


class _MergedHistory(History):
    """A compacted history whose ``writes`` field holds the already aggregated ``cells``."""

    def cells(self) -> DataFrame:
        return self.writes

    def merged(self) -> History:
        return self


def product_changes(
    a: History, b: History, lookup_old_product: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the cells ``(i, j, old_v, new_v, kind)`` that differ between the old and new product.

    ``lookup_old_product`` returns the old cells at the given coordinates ``(i, j)``. Only cells
    with a changed term are evaluated, using only their rows of A and columns of B. They are
    recomputed rather than adjusted by a delta, so floating-point error does not accumulate and a
    cell that loses its last term becomes exactly 0.
    """
    both_unmerged = not any(isinstance(history, _MergedHistory) for history in (a, b))
    if (
        both_unmerged
        and fits_broadcast(recent_a := a.recent())
        and fits_broadcast(recent_b := b.recent())
    ):
        changed_a = a.within(recent_a).changes()
        changed_b = b.within(recent_b).changes()
    else:
        # With too many changes to broadcast, every filter below would rescan and shuffle all writes.
        a, b = a.merged(), b.merged()
        changed_a, changed_b = a.changes(), b.changes()

    # Materialize because a product scans its operands twice, first to detect skewed join keys.
    matched_b_rows = materialize(
        b.within(changed_a.select(col("j").alias("i"))).version("new_v")
    )
    matched_a_columns = materialize(
        a.within(changed_b.select(col("i").alias("j"))).version("old_v")
    )
    terms = product_terms(changed_a, matched_b_rows).unionByName(
        product_terms(matched_a_columns, changed_b)
    )
    affected = materialize(terms.select("i", "j").distinct())

    a_rows = a.within(affected.select("i"))
    b_columns = b.within(affected.select("j"))
    recomputed = masked_product(
        a_rows.version("new_v"), b_columns.version("new_v"), affected
    )
    joined = recomputed.withColumnRenamed("v", "new_v").join(
        lookup_old_product(affected), ["i", "j"], "left"
    )
    change_type = when(col("old_v") == 0, "insert").when(col("new_v") == 0, "delete")
    return (
        joined.withColumn("old_v", coalesce_zero("v"))
        .filter("old_v != new_v")
        .select(
            "i", "j", "old_v", "new_v", change_type.otherwise("update").alias("kind")
        )
    )
