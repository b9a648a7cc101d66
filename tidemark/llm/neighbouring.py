"""Each document beside the one that follows it in the order of ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one range of ids.
RANGE_ROWS = 5_000


def with_following(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``following``, the text of the next document by ascending ``doc_id``.

    The last document is followed by the first, and a single one by itself. Rows without an id come before all
    others; rows that share an id are ordered by their texts. Null texts are empty.

    Ids are cut into ranges, and the first row of each range is also sent to the one before it, so every range
    is ordered by itself and texts are moved once.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place")
    )
    n_ranges = rows.count() // RANGE_ROWS + 1
    ranges = rows.select("place").repartitionByRange(n_ranges, "place").groupBy(F.spark_partition_id()).agg(F.min("place").alias("place"))
    starts = np.sort(ranges.toPandas()["place"].to_numpy(np.int64))

    @F.pandas_udf("array<int>")
    def in_ranges(places: pd.Series) -> pd.Series:
        """The range of each row, and for the first row of a range also the one before, counted from the end down."""
        own = np.searchsorted(starts, places, side="right") - 1
        first = starts[own] == places
        return pd.Series([[r, (r - 1) % len(starts)] if f else [r] for r, f in zip(own.tolist(), first.tolist())])

    spread = rows.select("*", F.posexplode(in_ranges("place")).alias("guest", "range"))
    order = Window.partitionBy("range").orderBy("guest", "place", "text")
    return (
        spread.withColumn("following", F.lead("text").over(order)).where("guest = 0").select("doc_id", "text", "following")
    )
