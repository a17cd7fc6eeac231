"""Identity resolution: link accounts that share contact details."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.operators.components import connected_components
from annalake.operators.joins import salted_lookup
from annalake.sources.events import user_events
from annalake.sources.tables import read_bronze
from annalake.storage.scratch import stage


def extract_contacts(bronze_df: DataFrame) -> DataFrame:
    """Return the distinct normalised emails and phones in each user's history; `contact` is null if missing."""
    # Lowercase ASCII only: `lower` would also merge addresses that differ in non-ASCII letters.
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    phone = F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(
        F.when(F.col("email").contains("@"), email), F.nullif(phone, F.lit(""))
    )
    return (
        user_events(bronze_df, "email", "phone")
        .select("_id", F.explode(contacts).alias("contact"))
        .distinct()
    )


def group_linked_accounts(bronze_df: DataFrame) -> DataFrame:
    """Label each user with the minimum `_id` and size of their connected component in the shared-contact graph."""
    contacts_df = stage(extract_contacts(bronze_df))
    non_null_df = contacts_df.where(F.isnotnull("contact"))
    # Link users who share a contact to a single hub user to avoid generating an edge for every pair.
    shared_contacts_df = (
        non_null_df.groupBy("contact")
        .agg(F.min("_id").alias("hub"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    edges_df = salted_lookup(
        non_null_df, shared_contacts_df, ["contact"], "_id", "inner"
    ).where(F.col("_id") != F.col("hub"))
    components_df = connected_components(edges_df.select("_id", "hub"))
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_df = salted_lookup(
        components_df, groups_df, ["component"], "node"
    ).withColumnRenamed("node", "_id")
    users_df = contacts_df.select("_id").distinct().join(linked_df, "_id", "left")
    return users_df.select(
        "_id",
        F.coalesce("group_id", "_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that have ever shared an email address or phone number, directly or transitively."""
    return group_linked_accounts(read_bronze(spark, data_dir))
