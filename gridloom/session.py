"""SparkSession builder with recommended defaults. The library also works with any other session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint every iteration, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sketches and tiles use object hash aggregation, which by default falls back to sort-based
    # aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Omit stage IDs from class names so identical stages in different plans reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "gridloom", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``options`` override ``DEFAULT_OPTIONS``."""
    conf = SparkConf().setAll(list({**DEFAULT_OPTIONS, **(options or {})}.items()))
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
