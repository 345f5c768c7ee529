"""Top-N selection for groups that may be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame

_PUSH_DOWN_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(df: DataFrame, group_by: str, order_by: str, n: int) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1 in ``place``.

    ``order_by`` is a SQL ordering and must have no ties. No task receives an entire group: for
    small ``n``, Spark pushes the per-group limit below the shuffle, and for larger ``n``, the limit
    is first applied to salted subgroups.
    """

    def rank_and_limit(candidates_df: DataFrame, partition_by: str) -> DataFrame:
        rank_expr = (
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        )
        return candidates_df.selectExpr(*df.columns, f"{rank_expr} AS place").filter(
            f"place <= {n}"
        )

    conf = df.sparkSession.conf
    if n > int(conf.get(_PUSH_DOWN_SETTING)):
        num_salts = conf.get("spark.sql.shuffle.partitions")
        salt_expr = f"pmod(xxhash64({', '.join(df.columns)}), {num_salts})"
        return rank_and_limit(rank_and_limit(df, f"{group_by}, {salt_expr}"), group_by)
    return rank_and_limit(df, group_by)
