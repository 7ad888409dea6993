"""Identity resolution for devices and user accounts linked by sign-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if

from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table


def resolve_identities(page_log: DataFrame) -> DataFrame:
    """Label each device-user pair with its connected component's id (minimum user id) and size.

    Each device is represented by its minimum user id, which gives a much smaller user-only graph.
    """
    edges = page_log.select("mid", "user_id").dropna().distinct()
    device_owners = edges.groupBy("mid").agg(F.min("user_id").alias("owner"))
    edges = materialize(skew_join(edges, device_owners, ["mid"]), "sign-ins")
    components = connected_components(edges.select("user_id", "owner").toDF("a", "b"))
    labelled = edges.join(components, col("user_id") == col("node"), "left").withColumn(
        "identity_id", coalesce("root", "user_id")
    )
    component_sizes = labelled.groupBy("identity_id").agg(
        count_if(col("user_id") == col("owner")).alias("n_devices"),
        count_distinct("user_id").alias("n_users"),
    )
    return skew_join(labelled, component_sizes, ["identity_id"]).select(
        "mid", "user_id", "identity_id", "n_devices", "n_users"
    )


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities from the sign-ins in the stored page views."""
    return resolve_identities(read_table(spark, data_dir, "dwd_page_log"))
