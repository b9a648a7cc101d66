"""Chat channel listings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tidemark.schemas import CHANNEL_JSON

# A channel id is a string of 1 to 20 ASCII digits, never a number.
CHANNEL_ID_PATTERN = r"^[0-9]{1,20}\z"


@dataclass
class ChannelRead:
    channels: DataFrame      # every row, with ``valid``
    quarantine: DataFrame    # the invalid rows


def validate_channels(channels: DataFrame) -> ChannelRead:
    """Flag rows whose id is not a digit string or whose type is missing.

    Values are kept as given: ids keep leading zeros and names are not trimmed.
    """
    valid = (F.coalesce(F.col("channel_id").rlike(CHANNEL_ID_PATTERN), F.lit(False))
             & F.col("type").isNotNull())
    flagged = channels.withColumn("valid", valid)
    return ChannelRead(flagged, flagged.where(~F.col("valid")))


def read_channel_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read exported listings: each file is one JSON array of channel objects.

    A listing is one guild's channels, so a file stays small; the position in
    the array becomes ``ord``.
    """
    files = spark.read.text(path, wholetext=True)
    parsed = files.select(F.input_file_name().alias("_file"),
                          F.from_json("value", T.ArrayType(CHANNEL_JSON)).alias("_rows"))
    return (parsed.select("_file", F.posexplode("_rows").alias("ord", "c"))
            .select(F.col("c.id").alias("channel_id"), F.col("c.name").alias("name"),
                    F.col("c.type").alias("type"), F.col("c.parent_id").alias("parent_id"),
                    F.col("c.topic").alias("topic"), F.col("ord").cast("long").alias("ord")))
