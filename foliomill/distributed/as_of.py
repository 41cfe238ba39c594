"""As-of joins that match rows to the nearest event in time without a per-key cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import drop_null_keys
from foliomill.distributed.ordered import with_running_aggregates, running_max


def as_of_join(
    df: DataFrame, events_df: DataFrame, key: str, time_col: str, forward: bool = False
) -> DataFrame:
    """Add an ``event`` column with the latest event for the row's key at or before ``time_col``.

    With ``forward``, match the earliest event at or after that time. Events are ordered by ``ts``
    and ``seq``. ``event`` is a struct of all event columns except the key, or null if there is no
    match. Rows and events are unioned into one timeline per key and the latest event is
    forward-filled, so the cost scales with the sum of the input sizes rather than their product.
    """
    direction = -1 if forward else 1
    sort_time = direction * F.unix_micros("ts")
    tiebreaker = F.bitwise_not("seq") if forward else F.col("seq")
    payload_cols = [name for name in events_df.columns if name != key]
    packed_events_df = drop_null_keys(events_df, key).select(
        key,
        sort_time.alias("moment"),
        F.lit(False).alias("asks"),
        F.struct(
            sort_time.alias("moment"), tiebreaker.alias("turn"), *payload_cols
        ).alias("happening"),
    )
    probe_df = drop_null_keys(df, key).withColumns(
        {"moment": direction * F.unix_micros(time_col), "asks": F.lit(True)}
    )
    # Also sort by the remaining columns so that rows sharing a timestamp can span partitions.
    timeline = with_running_aggregates(
        packed_events_df.unionByName(probe_df, allowMissingColumns=True),
        [key],
        [
            "moment",
            "asks",
            *(name for name in df.columns if name not in (key, time_col)),
        ],
        {"event": running_max("happening")},
        fold_ties=_deduplicate_events,
    )
    event = F.col("event").dropFields("moment", "turn").alias("event")
    joined_df = timeline.where("asks").select(*df.columns, event)
    return joined_df.unionByName(df.where(F.isnull(key)), allowMissingColumns=True)


def _deduplicate_events(timeline: DataFrame) -> DataFrame:
    return timeline.where("asks").unionByName(timeline.where(~F.col("asks")).distinct())
