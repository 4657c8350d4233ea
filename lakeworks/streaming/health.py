"""Skew and completeness metrics for topic partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr


def compute_partition_health(messages_df: DataFrame) -> DataFrame:
    """Compute health metrics for each topic partition without parsing payloads.

    ``missing_offsets`` counts the offsets missing between the first and last, and
    ``empty_payloads`` counts null or empty messages. A ``top_key_messages`` close to ``messages``
    indicates that the partition is skewed by a hot key.
    """
    key_stats_df = messages_df.groupBy("msg_partition", "msg_key").agg(
        count("*").alias("sent"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
        count_if(expr("msg_value IS NULL OR length(msg_value) = 0")).alias("empty"),
    )
    return key_stats_df.groupBy("msg_partition").agg(
        F.sum("sent").alias("messages"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - F.min("first") + 1 - F.sum("sent")).alias("missing_offsets"),
        F.sum("empty").alias("empty_payloads"),
        F.max(expr("if(msg_key IS NULL, 0, sent)")).alias("top_key_messages"),
    )
