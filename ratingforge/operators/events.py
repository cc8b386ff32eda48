"""Ratings as user-rates-item events for an event server."""

from pyspark.sql import DataFrame, functions as F


def to_rate_events(ratings: DataFrame) -> DataFrame:
    """event, entityType, entityId, targetEntityType, targetEntityId, properties{rating}.

    Ids become decimal text and the rating a 32-bit float, in that field order.
    """
    return ratings.select(
        F.lit("rate").alias("event"),
        F.lit("user").alias("entityType"),
        F.col("user_id").cast("string").alias("entityId"),
        F.lit("item").alias("targetEntityType"),
        F.col("item_id").cast("string").alias("targetEntityId"),
        F.struct(F.col("rating").cast("float").alias("rating")).alias("properties"))
