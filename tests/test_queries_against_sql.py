"""Check that each query expressible in SQL matches its reference SQL on every dataset."""

import pytest

from gridloom.queries import (
    cells,
    dense,
    documents,
    large_graph,
    listed_graphs,
    products,
    profiles,
    streams,
    text_files,
)
from tests.comparison import assert_same_table, run_sql

SQL_BY_QUERY = {
    text_files.matvec_job: text_files.TEXT_MATVEC_SQL,
    text_files.dense_product_job: text_files.DENSE_PRODUCT_SQL,
    text_files.sparse_text_product_job: text_files.SPARSE_TEXT_PRODUCT_SQL,
    text_files.tile_profile_job: text_files.TILE_PROFILE_SQL,
    text_files.read_coo_text: text_files.TYPED_LINES_SQL,
    text_files.read_vector_text: text_files.TEXT_VECTOR_SQL,
    text_files.sorted_text_export: text_files.SORTED_TRIPLES_SQL,
    text_files.write_coo_text: text_files.WRITTEN_MATRIX_SQL,
    text_files.write_vector_text: text_files.WRITTEN_VECTOR_SQL,
    documents.sparse_product_job: documents.DOCUMENT_PRODUCT_REPORT_SQL,
    documents.cell_store_load_job: documents.LOADED_STORE_SQL,
    documents.cell_store_update_job: documents.STORE_CHANGES_SQL,
    documents.to_cell_documents: documents.CELL_DOCUMENTS_SQL,
    documents.from_cell_documents: documents.CHECKED_DOCUMENTS_SQL,
    cells.merge_duplicates: cells.MERGED_WRITES_SQL,
    cells.distinct_cells: cells.DISTINCT_CELLS_SQL,
    cells.sort_cells: cells.SORTED_CELLS_SQL,
    cells.drop_zeros: cells.NONZERO_CELLS_SQL,
    cells.truncate_values: cells.TRUNCATED_CELLS_SQL,
    cells.matrix_row: cells.MATRIX_ROW_SQL,
    profiles.matrix_profile: profiles.MATRIX_PROFILE_SQL,
    profiles.infer_shape: profiles.MATRIX_SHAPES_SQL,
    profiles.frobenius_norm: profiles.FROBENIUS_NORMS_SQL,
    profiles.matrix_stats: profiles.MATRIX_STATS_SQL,
    profiles.pair_density: profiles.PAIR_DENSITY_SQL,
    profiles.product_report: profiles.PRODUCT_REPORT_SQL,
    profiles.block_stats: profiles.BLOCK_STATS_SQL,
    profiles.axis_profile: profiles.AXIS_PROFILE_SQL,
    profiles.structure_check: profiles.STRUCTURE_SQL,
    profiles.operand_dimension_check: profiles.DIMENSION_CHECK_SQL,
    dense.infer_dense_shape: dense.DENSE_SHAPE_SQL,
    dense.is_full: dense.FULLNESS_SQL,
    dense.to_dense_rows: dense.DENSE_ROWS_SQL,
    dense.to_blocks: dense.PACKED_TILES_SQL,
    dense.gram_matrix: dense.GRAM_MATRIX_SQL,
    dense.from_blocks: dense.TILE_CELLS_SQL,
    dense.block_matmul: dense.TILED_SQUARE_SQL,
    products.matmul: products.SPARSE_PRODUCT_SQL,
    products.matrix_square: products.MATRIX_SQUARES_SQL,
    products.matrix_add: products.MATRIX_SUM_SQL,
    products.sparse_matvec: products.SPARSE_MATVEC_SQL,
    products.matvec: products.FULL_MATVEC_SQL,
    products.chain_matvec: products.CHAINED_MATVEC_SQL,
    products.sparse_dense_product: products.SPARSE_DENSE_PRODUCT_SQL,
    products.masked_product: products.MASKED_PRODUCT_SQL,
    products.product_top_k: products.LARGEST_PRODUCT_CELLS_SQL,
    products.product_refresh: products.PRODUCT_CHANGES_SQL,
    products.order_supplier_product: products.ORDER_SUPPLIER_PRODUCT_SQL,
    products.column_normalize: products.UNIT_COLUMNS_SQL,
    products.column_similarity: products.SIMILAR_COLUMNS_SQL,
    listed_graphs.shallow_graph_job: listed_graphs.SHALLOW_VERDICTS_SQL,
    listed_graphs.shallow_violations: listed_graphs.SHALLOW_VIOLATIONS_SQL,
    listed_graphs.square_row_job: listed_graphs.SQUARE_ROW_SQL,
    listed_graphs.densify: listed_graphs.FULL_GRIDS_SQL,
    listed_graphs.transitive_closure: listed_graphs.DISTANCES_SQL,
    listed_graphs.graph_diameter: listed_graphs.DIAMETERS_SQL,
    listed_graphs.transition_matrix_power: listed_graphs.EIGHT_STEP_WALK_SQL,
    large_graph.adjacency: large_graph.ADJACENCY_SQL,
    large_graph.two_hop_walks: large_graph.TWO_HOP_WALKS_SQL,
    large_graph.is_shallow: large_graph.SHALLOW_VERDICT_SQL,
    large_graph.vertex_degrees: large_graph.VERTEX_DEGREES_SQL,
    large_graph.two_hop_reach: large_graph.TWO_HOP_REACH_SQL,
    large_graph.link_suggestions: large_graph.LINK_SUGGESTIONS_SQL,
    large_graph.triangle_counts: large_graph.TRIANGLE_COUNTS_SQL,
    large_graph.cheapest_two_hop: large_graph.CHEAPEST_TWO_HOP_SQL,
    large_graph.normalized_laplacian: large_graph.NORMALIZED_LAPLACIAN_SQL,
    large_graph.graph_contraction: large_graph.CATEGORY_FLOWS_SQL,
    streams.stream_cell_upsert: streams.CURRENT_CELLS_SQL,
    streams.stream_matvec: streams.CURRENT_MATVEC_SQL,
    streams.stream_write_stats: streams.HOURLY_WRITES_SQL,
    streams.stream_tile_fullness: streams.TILE_STATES_SQL,
    streams.stream_shallow_verdicts: streams.SHALLOW_SINCE_SQL,
    streams.stream_adjacency: streams.EDGE_OBSERVATIONS_SQL,
    streams.stream_two_hop_walks: streams.TEMPORAL_WALKS_SQL,
}


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(sql, id=query.__name__, marks=pytest.mark.result(of=query))
        for query, sql in SQL_BY_QUERY.items()
    ],
)
def test_query_matches_reference_sql(run, sql):
    assert_same_table(run.table, run_sql(run.data_dir, sql))
