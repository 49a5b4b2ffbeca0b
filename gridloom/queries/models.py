"""Queries that fit models. Any holdout data is excluded from training."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from gridloom.graph.edges import adjacency, undirected_adjacency, distinct_vertices
from gridloom.learning import kmeans, regression
from gridloom.learning.factorization import factorize
from gridloom.learning.links import predict_links
from gridloom.learning.vertices import classify_vertices, embed_vertices
from gridloom.plans.workspace import materialize
from gridloom.queries import inputs
from gridloom.queries.inputs import ROW_WIDTH, SEED
from gridloom.sources.folders import write_tables

FORECAST_START = datetime(2024, 3, 22, tzinfo=UTC)
TRAINING_PERIOD = timedelta(days=7)


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of ``response`` on the tall dense matrix."""
    rows = inputs.read_tall_matrix(spark, data_dir)
    return regression.ridge_regression(rows, ROW_WIDTH, "response", penalty=1.0)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that ``outcome`` is 1 for each row of the tall dense matrix."""
    rows = inputs.read_tall_matrix(spark, data_dir)
    return regression.logistic_regression(rows, ROW_WIDTH, "outcome", penalty=0.005)


def kmeans_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign the tall dense matrix's rows to eight clusters and write the centroids to a table."""
    clustering = kmeans.kmeans_rows(
        inputs.read_tall_matrix(spark, data_dir), ROW_WIDTH, k=8, seed=SEED
    )
    write_tables(inputs.output_folder(spark, output_dir), means=clustering.means)
    return clustering.members


def matrix_completion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Factorize matrix ``r``, write the factors to tables and predict a 10% holdout set."""
    cells = materialize(inputs.matrix(spark, data_dir, "r"))
    model = factorize(cells.filter(~_is_held_out_pair()), rank=5, seed=SEED)
    write_tables(
        inputs.output_folder(spark, output_dir), rows=model.rows, columns=model.columns
    )
    return model.predict(
        cells.filter(_is_held_out_pair()).withColumnRenamed("v", "actual")
    )


def nonnegative_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank-4 non-negative row and column factors from the non-negative cells of ``r``."""
    cells = materialize(inputs.matrix(spark, data_dir, "r").filter(col("v") >= 0))
    return factorize(cells, rank=4, seed=SEED, nonnegative=True).by_axis()


def vertex_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vertex's category, holding out the labels of IDs divisible by 5."""
    edges = inputs.read_edge_observations(spark, data_dir)
    train_labels = inputs.table(spark, data_dir, "vertex_labels").filter(
        col("vertex_id") % 5 != 0
    )
    return classify_vertices(
        distinct_vertices(edges), materialize(undirected_adjacency(edges)), train_labels
    )


def vertex_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn 16-dimensional embeddings that keep adjacent vertices close, holding out 10% of edges."""
    edges = inputs.read_edge_observations(spark, data_dir)
    train_edges = materialize(undirected_adjacency(edges.filter(~_is_held_out_pair())))
    return embed_vertices(distinct_vertices(edges), train_edges, width=16, seed=SEED)


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vertex pairs two hops apart as of ``FORECAST_START`` and label those linked later."""
    observations = inputs.read_edge_observations(spark, data_dir)
    past_observations = observations.filter(col("seen_at") < FORECAST_START)
    scores = predict_links(
        past_observations, learn_from=FORECAST_START - TRAINING_PERIOD
    )
    future_edges = adjacency(observations.filter(col("seen_at") >= FORECAST_START))
    labeled_scores = scores.join(future_edges, ["i", "j"], "left")
    return labeled_scores.select("i", "j", isnotnull("v").alias("linked"), "score")


def _is_held_out_pair() -> Column:
    """Check whether ``i + j`` is a multiple of 10, reducing each term first to avoid overflow."""
    return (col("i") % 10 + col("j") % 10) % 10 == 0
