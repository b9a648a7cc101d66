"""The landed webhook delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.schemas import DELIVERIES


def read_deliveries(spark: SparkSession, path: str, streaming: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the log with its declared schema, keeping the body's exact bytes.

    The producer assigns ``seq`` in arrival order and lands files in that
    order; as a stream, the file source records every file it has taken in its
    checkpoint, so a restart neither loses nor repeats a file.
    """
    if streaming:
        reader = spark.readStream.schema(DELIVERIES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return spark.read.schema(DELIVERIES).parquet(path)


def with_signature(deliveries: DataFrame, header: str = "x-kanban-signature-256") -> DataFrame:
    """Add the signature header's value (null when absent; names as given)."""
    return deliveries.withColumn("signature", F.try_element_at("headers", F.lit(header)))
