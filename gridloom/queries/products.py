"""Queries that add and multiply the write log's sparse matrices."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from gridloom.functions.numeric import is_finite
from gridloom.jobs.write_log import merge_operands, refresh_product, store_product
from gridloom.operators import algebra, similarity, top_cells
from gridloom.operators.cells import drop_zeros, merge_duplicates, transpose
from gridloom.operators.profile import materialize_with_shape
from gridloom.plans.workspace import materialize, tidy
from gridloom.queries import inputs
from gridloom.queries.inputs import BY_MATRIX, ROW_WIDTH

SMALL_QUANTITY = 5
LAST_REFRESH = datetime(2024, 3, 28, tzinfo=UTC)
CELLS_PER_ROW = 3
MIN_COSINE = 0.5


def matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparse product of matrices ``a`` and ``b``."""
    return algebra.matmul(
        inputs.matrix(spark, data_dir, "a"), inputs.matrix(spark, data_dir, "b")
    )


SPARSE_PRODUCT_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.j = b.i
GROUP BY ALL HAVING sum(a.v * b.v) <> 0
"""


def matrix_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each matrix by itself."""
    return algebra.matrix_square(
        materialize(inputs.matrices(spark, data_dir)), BY_MATRIX
    )


MATRIX_SQUARES_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT p.matrix, p.i, q.j, sum(p.v * q.v) AS v
FROM cells p JOIN cells q ON p.matrix = q.matrix AND p.j = q.i
GROUP BY ALL HAVING sum(p.v * q.v) <> 0
"""


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add matrices ``a`` and ``b``."""
    a = inputs.matrix(spark, data_dir, "a")
    b = inputs.matrix(spark, data_dir, "b")
    return algebra.matrix_add(a, b)


MATRIX_SUM_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT i, j, coalesce(a.v, 0) + coalesce(b.v, 0) AS v FROM a FULL JOIN b USING (i, j)
"""


def sparse_matvec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply matrix ``a`` by the input vector, returning only rows that have stored cells."""
    a = inputs.matrix(spark, data_dir, "a")
    return algebra.sparse_matvec(a, inputs.read_vector(spark, data_dir)).select(
        "i", "v"
    )


SPARSE_MATVEC_SQL = f"""
WITH {inputs.MATRICES_SQL}, {inputs.VECTOR_SQL}
SELECT a.i, coalesce(sum(a.v * x.v), 0) AS v FROM a LEFT JOIN x ON a.j = x.i GROUP BY ALL
"""


def matvec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply matrix ``a`` by the input vector, returning a dense result with one entry per row."""
    a, shape = materialize_with_shape(inputs.matrix(spark, data_dir, "a"))
    return algebra.matvec(a, inputs.read_vector(spark, data_dir), shape)


FULL_MATVEC_SQL = f"""
WITH product AS ({SPARSE_MATVEC_SQL})
SELECT i, coalesce(v, 0) AS v
FROM (SELECT unnest(range(max(i) + 1)) AS i FROM product) LEFT JOIN product USING (i)
"""


def chain_matvec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply ``A @ A.T @ B`` by the input vector without forming the nearly dense ``A @ A.T``."""
    a = materialize(inputs.matrix(spark, data_dir, "a"))
    b = inputs.matrix(spark, data_dir, "b")
    return algebra.chain_matvec(
        [a, transpose(a), b], inputs.read_vector(spark, data_dir)
    )


CHAINED_MATVEC_SQL = f"""
WITH {inputs.MATRICES_SQL}, {inputs.VECTOR_SQL},
bx AS (SELECT b.i, sum(b.v * x.v) AS v FROM b JOIN x ON b.j = x.i GROUP BY ALL),
atbx AS (SELECT a.j, sum(a.v * bx.v) AS v FROM a JOIN bx USING (i) GROUP BY ALL)
SELECT a.i, coalesce(sum(a.v * atbx.v), 0) AS v FROM a LEFT JOIN atbx USING (j) GROUP BY ALL
"""


def sparse_dense_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply matrix ``a`` by the tall dense matrix, returning dense rows."""
    a = inputs.matrix(spark, data_dir, "a")
    return algebra.sparse_dense_product(
        a, inputs.read_tall_matrix(spark, data_dir), ROW_WIDTH
    )


SPARSE_DENSE_PRODUCT_SQL = f"""
WITH {inputs.MATRICES_SQL}, {inputs.TALL_MATRIX_SQL},
sums AS (
    SELECT p.i, c, coalesce(sum(p.v * vals[c + 1]), 0) AS v
    FROM (SELECT *, unnest(range({ROW_WIDTH})) AS c FROM a) p LEFT JOIN tall ON p.j = tall.i
    GROUP BY ALL
)
SELECT i, list(v ORDER BY c) AS vals FROM sums GROUP BY i
"""


def masked_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nearly dense ``A @ A.T`` only at the non-zero cells of matrix ``b``."""
    a = inputs.matrix(spark, data_dir, "a")
    mask = materialize(drop_zeros(inputs.matrix(spark, data_dir, "b")))
    return algebra.masked_product(a, transpose(a), mask)


MASKED_PRODUCT_SQL = f"""
WITH {inputs.MATRICES_SQL},
probes AS MATERIALIZED (SELECT i, b.j, a.j AS k, a.v FROM b JOIN a USING (i) WHERE a.v <> 0),
terms AS (
    SELECT p.i, p.j, p.v * a.v AS term FROM probes p JOIN a ON a.i = p.j AND a.j = p.k
    WHERE a.v <> 0
)
SELECT i, j, coalesce(sum(term), 0) AS v, count(term) AS n_terms
FROM b LEFT JOIN terms USING (i, j) WHERE b.v <> 0 GROUP BY ALL
"""


def product_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest cells in each row of the product of ``a`` and ``b``."""
    a = inputs.matrix(spark, data_dir, "a")
    b = inputs.matrix(spark, data_dir, "b")
    return top_cells.product_top_k(a, b, CELLS_PER_ROW)


LARGEST_PRODUCT_CELLS_SQL = f"""
SELECT i, row_number() OVER (PARTITION BY i ORDER BY v DESC, j)::INT AS place, j, v
FROM ({SPARSE_PRODUCT_SQL}) QUALIFY place <= {CELLS_PER_ROW}
"""


@tidy
def product_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``A @ B`` as of ``LAST_REFRESH``, merge in later writes and return the changed cells."""
    log_path = inputs.table_path(data_dir, "matrix_cells")
    table_path = f"{inputs.output_folder(spark, output_dir)}/product"
    merged_operands = merge_operands(spark, log_path, "a", "b", LAST_REFRESH)
    store_product(
        spark, log_path, "a", "b", LAST_REFRESH, table_path, merged=merged_operands
    )
    return refresh_product(
        spark, log_path, "a", "b", LAST_REFRESH, table_path, merged=merged_operands
    )


PRODUCT_CHANGES_SQL = f"""
WITH {inputs.MATRICES_SQL},
earlier AS (
    SELECT matrix, i, j, arg_max(v, write_id) AS v FROM writes
    WHERE written_at < TIMESTAMPTZ '{LAST_REFRESH}' GROUP BY ALL
),
terms AS (
    SELECT p.i, q.j, p.v * q.v AS old_term, 0 AS new_term
    FROM earlier p JOIN earlier q ON p.j = q.i WHERE p.matrix = 'a' AND q.matrix = 'b'
    UNION ALL SELECT a.i, b.j, 0, a.v * b.v FROM a JOIN b ON a.j = b.i
)
SELECT i, j, sum(old_term) AS old_v, sum(new_term) AS new_v,
       CASE WHEN old_v = 0 THEN 'insert' WHEN new_v = 0 THEN 'delete' ELSE 'update' END AS kind
FROM terms GROUP BY i, j HAVING old_v <> new_v
"""


def order_supplier_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score order-supplier pairs by multiplying two matrices built from the line items.

    The order-by-part matrix holds total quantities. The part-by-supplier matrix holds the net
    count of small shipments (accepted minus returned).
    """
    line_items = inputs.table(spark, data_dir, "lineitem")
    line_items = line_items.filter(isnotnull("l_partkey") & is_finite("l_quantity"))
    order_quantities = line_items.select("l_orderkey", "l_partkey", "l_quantity").toDF(
        "i", "j", "v"
    )
    return_flag = col("l_returnflag")
    shipment_sign = (
        when(return_flag == "A", 1.0).when(return_flag == "R", -1.0).otherwise(0.0)
    )
    small_shipments = line_items.filter(
        (col("l_quantity") <= SMALL_QUANTITY) & isnotnull("l_suppkey")
    )
    shipment_cells = small_shipments.select(
        "l_partkey", "l_suppkey", shipment_sign
    ).toDF("i", "j", "v")
    net_shipments = materialize(merge_duplicates(shipment_cells, "sum"))
    return algebra.matmul(merge_duplicates(order_quantities, "sum"), net_shipments)


ORDER_SUPPLIER_PRODUCT_SQL = f"""
WITH items AS (SELECT * FROM lineitem WHERE l_partkey IS NOT NULL AND isfinite(l_quantity)),
a AS (SELECT l_orderkey AS i, l_partkey AS k, sum(l_quantity) AS v FROM items GROUP BY ALL),
b AS (
    SELECT l_partkey AS k, l_suppkey AS j,
           sum(CASE l_returnflag WHEN 'A' THEN 1 WHEN 'R' THEN -1 ELSE 0 END)::DOUBLE AS v
    FROM items WHERE l_quantity <= {SMALL_QUANTITY} AND l_suppkey IS NOT NULL GROUP BY ALL
)
SELECT i, j, sum(a.v * b.v) AS v FROM a JOIN b USING (k) GROUP BY ALL HAVING sum(a.v * b.v) <> 0
"""


def column_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the columns of each matrix to unit L2 norm."""
    return algebra.normalize_columns(
        materialize(inputs.matrices(spark, data_dir)), BY_MATRIX
    )


UNIT_COLUMNS_SQL = f"""
WITH {inputs.MATRICES_SQL}
SELECT matrix, i, j, v / sqrt(sum(v * v) OVER (PARTITION BY matrix, j)) AS v FROM cells WHERE v <> 0
"""


def column_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all column pairs of matrix ``a`` with a cosine similarity of at least 0.5."""
    return similarity.similar_columns(inputs.matrix(spark, data_dir, "a"), MIN_COSINE)


SIMILAR_COLUMNS_SQL = f"""
WITH {inputs.MATRICES_SQL},
weighed AS (SELECT *, sum(v * v) OVER (PARTITION BY j) AS mass FROM a),
dots AS (
    SELECT p.j AS j1, q.j AS j2, p.mass * q.mass AS masses, sum(p.v * q.v) AS dot
    FROM weighed p JOIN weighed q ON p.i = q.i AND p.j < q.j GROUP BY ALL
)
SELECT j1, j2, dot / sqrt(masses) AS cosine FROM dots
WHERE dot > 0 AND dot * dot >= {MIN_COSINE**2} * masses
"""


def approx_column_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly similar column pairs of matrix ``a`` approximately, using weighted hashing."""
    a = inputs.matrix(spark, data_dir, "a")
    return similarity.approx_similar_columns(a, MIN_COSINE, inputs.SEED)
