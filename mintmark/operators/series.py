"""Time series operators: runs of equal values (gaps and islands) and exponentially weighted moving averages."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Total weight decay across one block of a series: well within the range of a double, but underflows when squared.
_DECAY_PER_BLOCK = 1e-200


def collapse_consecutive_runs(
    df: DataFrame, key: str, time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``attributes`` into one row per run, using null-safe equality.

    ``time_col`` must be a timestamp that is unique per key. Each run gets a 1-based ``version``, ``valid_from``,
    ``valid_to`` (the next run's start) and ``row_count``. No task has to process all rows of a key: runs are detected
    per hour, then a window over one summary row per hour numbers them and merges those that cross hour boundaries.
    """
    hourly_runs = _find_hourly_runs(df, key, time_col, attributes)
    # Emit each hourly run twice: once for its own version and once to supply the previous version's valid_to.
    exploded_runs = hourly_runs.join(
        _count_runs_before_each_hour(hourly_runs, key), [key, "hour"]
    ).selectExpr(
        key,
        "state",
        "time",
        "row_count",
        "earlier_runs + piece AS run",
        "explode(array(true, false)) AS is_own",
    )
    return (
        exploded_runs.selectExpr("*", "int(if(is_own, run, run - 1)) AS version")
        .where("version > 0")
        .groupBy(key, "version")
        .agg(
            expr("first(state) FILTER (WHERE is_own) AS state"),
            expr("min(time) FILTER (WHERE is_own) AS valid_from"),
            expr("min(time) FILTER (WHERE NOT is_own) AS valid_to"),
            expr("sum(row_count) FILTER (WHERE is_own) AS row_count"),
        )
        .select(key, "version", "state.*", "valid_from", "valid_to", "row_count")
    )


def _find_hourly_runs(
    df: DataFrame, key: str, time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return runs per key and ``hour``, numbered by ``piece``, with ``state``, start ``time`` and ``row_count``."""
    hour_window = f"OVER (PARTITION BY {key}, hour ORDER BY time)"
    # Make the hour non-nullable so joining on it adds no filter that would prevent exchange reuse.
    return (
        df.selectExpr(
            key, f"{time_col} AS time", f"struct({', '.join(attributes)}) AS state"
        )
        .selectExpr("*", "coalesce(unix_seconds(time) DIV 3600, 0) AS hour")
        .selectExpr("*", f"state IS DISTINCT FROM lag(state) {hour_window} AS is_new")
        .selectExpr("*", f"count_if(is_new) {hour_window} AS piece")
        .groupBy(key, "hour", "piece", "state")
        .agg(expr("min(time) AS time"), expr("count(*) AS row_count"))
    )


def _count_runs_before_each_hour(hourly_runs: DataFrame, key: str) -> DataFrame:
    """Return ``earlier_runs`` per key and ``hour``: the number of runs that ended before that hour's first run."""
    hourly_summary = hourly_runs.groupBy(key, "hour").agg(
        expr("min_by(state, piece) AS opening"),
        expr("max_by(state, piece) AS closing"),
        expr("count(*) AS n"),
    )
    key_window = f"OVER (PARTITION BY {key} ORDER BY hour)"
    flagged = hourly_summary.selectExpr(
        key, "hour", "n", f"int(opening <=> lag(closing) {key_window}) AS continues"
    )
    return flagged.selectExpr(
        key, "hour", f"sum(n - continues) {key_window} - n AS earlier_runs"
    )


def fading_mean(
    df: DataFrame, key: str, time_col: str, value_col: str, decay: float
) -> DataFrame:
    """Add a ``fading_mean`` column with the exponentially weighted moving average (EWMA) of ``value_col`` per key.

    The average starts at the key's first value, then follows ``decay * previous + (1 - decay) * value``. To compute it
    with a window, the recurrence is unrolled into a running sum of values scaled by ``decay ** -position``. That
    factor would overflow on a long series, so positions restart in each block, and each block carries over the sums
    of the previous two. Weights from older blocks underflow a double.
    """
    block_size = int(math.log(_DECAY_PER_BLOCK) / math.log(decay))
    block_decay = f"pow({decay}D, {block_size})"

    def block_sum_sql(offset: int) -> str:
        frame = f"PARTITION BY {key} ORDER BY _block RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING"
        return f"coalesce(sum(_scaled) OVER ({frame}), 0)"

    running_sum = f"sum(_scaled) OVER (PARTITION BY {key}, _block ORDER BY _position ROWS UNBOUNDED PRECEDING)"
    carryover = (
        f"({block_sum_sql(1)} + {block_sum_sql(2)} * {block_decay}) * {block_decay}"
    )
    return (
        df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {key} ORDER BY {time_col}) - 1 AS _index",
        )
        .selectExpr(
            "*",
            f"_index DIV {block_size} AS _block",
            f"pmod(_index, {block_size}) AS _position",
        )
        .selectExpr(
            "*",
            f"{value_col} * if(_index = 0, 1, 1 - {decay}D) * pow({decay}D, -_position) AS _scaled",
        )
        .selectExpr(
            *df.columns,
            f"({running_sum} + {carryover}) * pow({decay}D, _position) AS fading_mean",
        )
    )
