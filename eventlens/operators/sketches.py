"""Heavy hitters from Spark's frequent-items sketch.

Each task keeps a sketch of bounded size, whatever the number of distinct items, and
only the sketches cross the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch that tracks n values overestimates a count by at most this share of all rows, over n.
_ERROR_TIMES_TRACKED = 3.5


def heavy_hitters(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Values of ``col`` with at least ``support`` of the rows that aren't null.

    Reports every value at or above ``support`` and none below ``support - error``.
    ``est`` is its count, too high by at most ``error`` of the rows.
    """
    if not 0 < error <= support:
        raise ValueError("need 0 < error <= support")
    # No more values than this can be estimated at ``support`` or above.
    most = math.ceil(1 / (support - error / 2))
    tracked = max(most, math.ceil(2 * _ERROR_TIMES_TRACKED / error))
    found = df.agg(F.count(col).alias("_total"),
                   F.call_function("approx_top_k", F.col(col), F.lit(most), F.lit(tracked)).alias("_top"))
    return found.select("_total", F.inline("_top")).filter(F.col("count") >= F.col("_total") * support) \
        .select(F.col("item").alias(col), F.col("count").alias("est"))
