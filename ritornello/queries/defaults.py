"""Default parameter values for the predefined queries."""

from datetime import date

from pyspark.sql import SparkSession

from ritornello.sources.files import new_scratch_path

CUTOFF = date(2026, 6, 18)
"""Default cutoff: the date the source tables were exported."""

FEED_CUTOFF = date(2026, 6, 28)
"""Latest date covered by the nightly feed."""

MONTH_BEFORE_CUTOFF = date(2026, 5, 18)
QUARTER_BEFORE_CUTOFF = date(2026, 3, 18)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_scratch_path(spark, "output")
