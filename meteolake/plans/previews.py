"""Job input previews: schema, row count and sample rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, collect_list, expr, lit, posexplode, struct

from meteolake.sources import tables

log = logging.getLogger(__name__)

BATCH_PREVIEW_ROWS = 5
SERVING_PREVIEW_ROWS = 10


def describe_input(df: DataFrame, num_rows: int) -> DataFrame:
    """Return one row per column with its type, the total ``row_count`` and sample values.

    ``preview_values`` is a JSON array of strings and nulls from up to ``num_rows`` arbitrary rows,
    in the same row order for every column. The count reads no columns, and the preview scan stops
    at the limit.
    """
    string_values = array(*(df[name].cast("string") for name in df.columns))
    preview = df.limit(num_rows).agg(collect_list(string_values).alias("shown"))
    columns = array(*(struct(lit(name), lit(dtype)) for name, dtype in df.dtypes))
    return preview.select("shown", posexplode(columns).alias("index", "column")).select(
        expr("index + 1 AS position"),
        expr("column.col1 AS column_name"),
        expr("column.col2 AS column_type"),
        df.selectExpr("count(*)").scalar().alias("row_count"),
        expr("to_json(transform(shown, row -> row[index])) AS preview_values"),
    )


def log_input(name: str, df: DataFrame, num_rows: int) -> None:
    """Log the output of :func:`describe_input`."""
    columns = describe_input(df, num_rows).collect()
    log.info("%s holds %d rows", name, columns[0].row_count)
    for column in columns:
        log.info(
            "  %s %s: %s", column.column_name, column.column_type, column.preview_values
        )


def job_input_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema, row count and sample rows of the batch and serving job inputs."""

    def describe_table(job: str, table: str, num_rows: int) -> DataFrame:
        df = spark.read.parquet(tables.path(data_dir, table), recursiveFileLookup=True)
        return describe_input(df, num_rows).select(lit(job).alias("job"), "*")

    return describe_table("batch", "lake_readings", BATCH_PREVIEW_ROWS).union(
        describe_table("serving", "daily_view", SERVING_PREVIEW_ROWS)
    )
