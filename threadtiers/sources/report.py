"""Format and write a cluster summary as a fixed-width text report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string

from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.sources.table import Table

# Report layout: title, column headers and separator, followed by the per-cluster line format.
HEADER = (
    "Resulting clusters:",
    "  maxScore  medianScore  Dominant language (%percent)  Questions",
    "================================================================",
)
LINE_FORMAT = "%10d  %11d  %-17s (%-5.1f%%)      %7d"


def format_report_lines(summary: DataFrame) -> DataFrame:
    """Return ``position``, ``cluster_id`` and a formatted ``line`` for each cluster."""
    fields = ("max_score", "median_score", "dominant_label", "dominant_pct", "size")
    line = format_string(LINE_FORMAT, *fields)
    return summary.select("position", "cluster_id", line.alias("line"))


def write_report(summary: DataFrame, path: str, header: bool = True) -> Table:
    """Write a summary as a single text file with one line per cluster, ordered by ``position``."""
    spark = summary.sparkSession
    lines = format_report_lines(summary).select("position", "line")
    if header:
        header_rows = enumerate(HEADER, start=-len(HEADER))
        lines = create_local_dataframe(
            spark, header_rows, "position int, line string"
        ).unionByName(lines)
    sorted_lines = lines.coalesce(1).sortWithinPartitions("position").select("line")
    return Table(spark, path, file_format="text").replace(sorted_lines)
