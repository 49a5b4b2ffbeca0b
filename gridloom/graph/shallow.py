"""Check whether a directed graph is *shallow*, meaning connected within two hops.

A *violation* is an ordered pair of distinct vertices with no walk of one or two edges between
them. The default rule exempts pairs on the anti-diagonal, ``i + j = n - 1``. The strict rule does
not, and is equivalent to a diameter of at most 2. The *witness* is the smallest violation.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    greatest,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from gridloom.functions.numeric import (
    Operand,
    as_column,
    bit_mask,
    coalesce_zero,
    to_wide_decimal,
)
from gridloom.graph.edges import adjacency_shapes, drop_self_loops
from gridloom.graph.walks import two_hop_reach
from gridloom.operators.algebra import product_terms, require_shape
from gridloom.plans.grids import row_segments, segment_columns, segment_start
from gridloom.plans.iteration import add_terms
from gridloom.plans.joins import lookup_join, pair_join, num_shuffle_partitions
from gridloom.plans.ranking import first_missing_index
from gridloom.plans.workspace import (
    materialize,
    materialize_measured,
    create_local_frame,
)

_RULE_COLUMN = "exempt_antidiagonal"


def shallow_violations(edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """Return every violation ``(graph_id, i, j, exempt)`` of the strict rule, for multiple graphs.

    ``graphs`` is ``(graph_id, n_vertices)``. ``exempt`` flags the pairs that the default rule
    exempts.
    """
    segments = _missed_targets(edges, graphs).filter(col("missed") != 0)
    pairs = segments.withColumn("j", explode(segment_columns()))
    is_missed = col("missed").bitwiseAND(_column_bit_mask(col("j"))) != 0
    is_exempt = col("j") == _antidiagonal_column()
    return pairs.filter(is_missed).select(
        "graph_id", "i", "j", is_exempt.alias("exempt")
    )


def shallow_verdicts(
    edges: DataFrame, graphs: DataFrame, exempt_antidiagonal: bool = True
) -> DataFrame:
    """Return the edge, walk and violation counts, verdict and witness for each graph in ``graphs``."""
    return verdicts_from_segments(
        _missed_targets(edges, graphs), graphs, exempt_antidiagonal
    )


def squared_segments(edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """Return all row segments of A and A @ A, with the columns ``verdicts_from_segments`` needs.

    Use ``edge_value`` to read a cell of A and ``segment_value`` to read a cell of A @ A. A row of
    A @ A is the sum of the rows of the vertex's successors. Those rows are shuffled as segment
    bitmasks, and walks are counted only after the last shuffle. A segment receives at most one
    bitmask per successor.
    """
    keys = ["graph_id", "i", "first"]
    edge_masks = materialize(_edge_bitmasks(edges))
    successors = product_terms(
        edges, edge_masks.toDF("graph_id", "i", "j", "v"), ["graph_id"]
    )
    successor_masks = successors.selectExpr(
        "graph_id", "i", "j AS first", "b AS onward"
    )
    segments = row_segments(graphs.sparkSession, adjacency_shapes(graphs), ["graph_id"])
    walk_mask = coalesce("bits", "onward")
    aggregated = (
        edge_masks.unionByName(successor_masks, allowMissingColumns=True)
        .unionByName(segments, allowMissingColumns=True)
        # Repartition first to skip map-side aggregation, which does not shrink collected lists.
        .repartition(num_shuffle_partitions(graphs.sparkSession), *keys)
        .groupBy(*keys)
        .agg(
            coalesce_zero(bit_or("bits")).alias("bits"),
            collect_list("onward").alias("onward"),
            coalesce_zero(bit_or(walk_mask)).alias("reached"),
            coalesce_zero(F.sum(bit_count("bits"))).alias("n_edges"),
            F.sum(bit_count(walk_mask)).alias("n_walks"),
            F.max("last").alias("last"),
            F.max("width").alias("width"),
        )
    )

    def count_two_hop_walks(column: Column) -> Column:
        return aggregate("onward", lit(0), lambda n, bits: n + _bit_at(bits, column))

    reached_columns = F.filter(
        segment_columns(), lambda column: _bit_at("reached", column) == 1
    )
    walk_counts = map_from_arrays(
        reached_columns, transform(reached_columns, count_two_hop_walks)
    )
    return _with_missed_targets(
        aggregated.withColumn("stored", walk_counts).drop("onward")
    )


def edge_value(column: Column) -> Column:
    """Return the value of A (0 or 1) at ``column`` in a row of ``squared_segments``."""
    return _bit_at("bits", column)


def verdicts_from_segments(
    segments: DataFrame, graphs: DataFrame, exempt_antidiagonal: bool
) -> DataFrame:
    """Compute ``shallow_verdicts`` from row segments that already have the ``missed`` bitmask."""
    missed = col("missed")
    if exempt_antidiagonal:
        missed = missed.bitwiseAND(
            bitwise_not(_column_bit_mask(_antidiagonal_column()))
        )
    first_missed = col("first") + bit_count(bitwise_not(missed).bitwiseAND(missed - 1))
    witness = F.min(when(missed != 0, struct("i", first_missed.alias("j"))))
    return (
        segments.unionByName(graphs.select("graph_id"), allowMissingColumns=True)
        .groupBy("graph_id")
        .agg(
            coalesce_zero(F.sum("n_edges")).alias("n_edges"),
            coalesce_zero(F.sum("n_walks")).alias("n_walks"),
            coalesce_zero(F.sum(bit_count(missed))).alias("n_violations"),
            witness.isNull().alias("shallow"),
            witness["i"].alias("witness_i"),
            witness["j"].alias("witness_j"),
        )
    )


def incremental_two_hop_pairs(new_edges: DataFrame, old_edges: DataFrame) -> DataFrame:
    """Return the pairs ``(graph_id, i, j, v, since)`` connected within two hops using a new edge.

    Edges are ``(graph_id, i, j, v)``, where ``v`` is the first-seen time. A walk exists from the
    time of its latest edge, and ``since`` is the time of a pair's earliest walk. A pair's ``v`` is
    null unless it is itself an edge. Walks that use only ``old_edges`` are not recomputed.
    """
    two_hop_terms = product_terms(
        new_edges, old_edges.union(new_edges), ["graph_id"]
    ).unionByName(product_terms(old_edges, new_edges, ["graph_id"]))
    two_hop_pairs = two_hop_terms.withColumn("since", greatest("a", "b"))
    direct_pairs = new_edges.withColumn("since", col("v"))
    return earliest_pairs(
        direct_pairs.unionByName(two_hop_pairs, allowMissingColumns=True)
    )


def earliest_pairs(pairs: DataFrame) -> DataFrame:
    """Merge batches of ``incremental_two_hop_pairs``, keeping the earliest times for each pair."""
    return pairs.groupBy("graph_id", "i", "j").agg(
        *(F.min(n).alias(n) for n in ("v", "since"))
    )


def shallow_verdicts_with_onset(pairs: DataFrame, graphs: DataFrame) -> DataFrame:
    """Return each graph's ``n_edges``, default verdict and the time it became shallow (``shallow_at``).

    ``pairs`` holds the ``earliest_pairs`` of all graphs. A graph becomes shallow when its last
    required pair is connected.
    """
    sizes = graphs.select("graph_id", "n_vertices")
    pairs_with_sizes = lookup_join(pairs, sizes, ["graph_id"]).unionByName(
        sizes, allowMissingColumns=True
    )

    i, j = col("i"), col("j")
    since = when((i != j) & (i + j + 1 != col("n_vertices")), col("since"))
    shallow = F.count(since) == _required_pair_count("n_vertices")
    return (
        pairs_with_sizes.groupBy("graph_id", "n_vertices")
        .agg(
            F.count("v").alias("n_edges"),
            shallow.alias("shallow"),
            when(shallow, F.max(since)).alias("shallow_at"),
        )
        .drop("n_vertices")
    )


def is_shallow(edges: DataFrame, n: int) -> DataFrame:
    """Return the verdict, violation count and witness of a single graph, with one row per rule.

    Vertex IDs are 0 to ``n - 1``. Neither the full vertex range nor all its pairs are enumerated:
    the violation count is required pairs minus connected pairs, and the witness is found by
    searching for gaps in the IDs present.
    """
    edges = require_shape(edges, (n, n))
    reach = two_hop_reach(edges).select(col("vertex_id").alias("i"), "n_out")
    reach_counts, totals = materialize_measured(
        add_terms(reach, _vertices_reaching_antidiagonal(edges, n)),
        strict=coalesce_zero(F.sum(to_wide_decimal("n_out"))),
        mirrored=coalesce_zero(F.sum("mirrored")),
    )
    n_violations = {
        False: n * (n - 1) - int(totals["strict"]),
        True: n * (n - 2) + n % 2 - int(totals["strict"]) + totals["mirrored"],
    }
    verdicts = create_local_frame(
        edges.sparkSession,
        [(rule, n, count == 0, Decimal(count)) for rule, count in n_violations.items()],
        f"{_RULE_COLUMN} boolean, n bigint, shallow boolean, n_violations decimal(38,0)",
    )
    violated_rules = verdicts.filter(~col("shallow")).select(_RULE_COLUMN)
    sources = materialize(_first_incomplete_source(reach_counts, violated_rules, n))
    witnesses = _first_missed_target(edges, sources, n).toDF(
        _RULE_COLUMN, "witness_i", "witness_j"
    )
    return verdicts.join(witnesses, _RULE_COLUMN, "left")


def _missed_targets(edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """Return row segments with a ``missed`` bitmask of other vertices not reachable in two hops.

    With adjacency rows stored as bitmasks, a vertex's reachable set is the bitwise OR of its own row
    and its successors' rows. This avoids enumerating individual walks or pairs.
    """
    keys = ["graph_id", "i", "first"]
    edge_masks = _edge_bitmasks(edges)
    successor_masks = pair_join(
        edges.select("graph_id", "i", col("j").alias("k")),
        edge_masks.withColumnRenamed("i", "k"),
        ["graph_id", "k"],
    )
    segments = row_segments(graphs.sparkSession, adjacency_shapes(graphs), ["graph_id"])
    return _with_missed_targets(
        edge_masks.withColumn("n_edges", bit_count("bits"))
        .unionByName(successor_masks, allowMissingColumns=True)
        .unionByName(segments, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            coalesce_zero(bit_or("bits")).alias("reached"),
            F.sum("n_edges").alias("n_edges"),
            F.sum(bit_count("bits")).alias("n_walks"),
            F.max("last").alias("last"),
            F.max("width").alias("width"),
        )
    )


def _edge_bitmasks(edges: DataFrame) -> DataFrame:
    """Return ``(graph_id, i, first, bits)`` for each row segment of A that contains an edge."""
    segmented_edges = edges.withColumn("first", segment_start("j"))
    bits = bit_or(bit_mask(col("j") - col("first")))
    return segmented_edges.groupBy("graph_id", "i", "first").agg(bits.alias("bits"))


def _with_missed_targets(segments: DataFrame) -> DataFrame:
    highest_bit = _column_bit_mask(col("last"))
    off_diagonal_mask = highest_bit.bitwiseOR(highest_bit - 1) - _column_bit_mask(
        col("i")
    )
    return segments.withColumn(
        "missed", off_diagonal_mask.bitwiseAND(bitwise_not("reached"))
    )


def _column_bit_mask(column: Column) -> Column:
    """Return the bitmask for ``column`` in the current row segment, or 0 if it is out of range."""
    in_segment = column.between(col("first"), col("last"))
    return coalesce_zero(when(in_segment, bit_mask(column - col("first"))))


def _bit_at(bits: Operand, column: Column) -> Column:
    """Return the bit (0 or 1) of ``bits`` for ``column`` in the current row segment."""
    return getbit(as_column(bits), (column - col("first")).cast("int"))


def _antidiagonal_column() -> Column:
    return col("width") - 1 - col("i")


def _required_pair_count(n_vertices: Operand) -> Column:
    """Count the ordered pairs on neither diagonal; the diagonals intersect if ``n_vertices`` is odd."""
    n = greatest(as_column(n_vertices), lit(0))
    return to_wide_decimal(n) * to_wide_decimal(n - 2) + n % 2


def _vertices_reaching_antidiagonal(edges: DataFrame, n: int) -> DataFrame:
    """Return ``(i, mirrored = 1)`` for vertices that reach a distinct ``n - 1 - i`` within two hops."""
    candidate_walks = edges.select(
        "i", col("j").alias("k"), (n - 1 - col("i")).alias("j")
    )
    one_hop = candidate_walks.filter(col("k") == col("j"))
    two_hop = lookup_join(
        candidate_walks, edges.select("i", "j").toDF("k", "j"), ["k", "j"]
    )
    sources = drop_self_loops(one_hop.unionByName(two_hop)).select("i").distinct()
    return sources.withColumn("mirrored", lit(1))


def _first_incomplete_source(
    reach_counts: DataFrame, rules: DataFrame, n: int
) -> DataFrame:
    misses_antidiagonal = (col("mirrored") == 0) & (col("i") != n - 1 - col("i"))
    n_exempt = (col(_RULE_COLUMN) & misses_antidiagonal).cast("int")
    per_rule = reach_counts.withColumn(_RULE_COLUMN, explode(lit([False, True])))
    complete_sources = per_rule.filter(col("n_out") + n_exempt == n - 1)
    return first_missing_index(
        rules, lookup_join(complete_sources, rules, [_RULE_COLUMN], "left_semi"), "i"
    )


def _first_missed_target(edges: DataFrame, sources: DataFrame, n: int) -> DataFrame:
    def extend_walks(walks: DataFrame) -> DataFrame:
        next_edges = edges.select("i", "j").toDF("k", "j")
        return lookup_join(next_edges, walks.withColumnRenamed("j", "k"), ["k"]).select(
            _RULE_COLUMN, "i", "j"
        )

    self_pairs = sources.withColumn("j", col("i"))
    exempt_pairs = sources.filter(_RULE_COLUMN).withColumn("j", n - 1 - col("i"))
    one_hop = materialize(extend_walks(self_pairs))
    return first_missing_index(
        sources,
        self_pairs.union(exempt_pairs).union(one_hop).union(extend_walks(one_hop)),
        "j",
    )
