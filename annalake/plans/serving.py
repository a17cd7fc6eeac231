"""Serve gold to consumers through ad hoc SQL and snapshot-isolated reads."""

import json
from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.defaults import REFERENCE_DATE
from annalake.functions.times import instant
from annalake.plans.gold import SOURCE_VERSION_KEY, build_standalone_gold
from annalake.plans.incremental import read_latest_gold
from annalake.plans.refresh import refresh
from annalake.sources.tables import read_bronze
from annalake.storage.lake import (
    BRONZE_TABLE,
    GOLD_TABLE,
    SILVER_TABLE,
    Lake,
    create_lake_from_data_dir,
    create_scratch_lake,
)
from annalake.storage.layer import Layer

_INHERITED_SETTINGS = ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")
_DISABLED_SETTINGS = ("spark.sql.runSQLOnFiles", "spark.sql.variable.substitute")
_FORBIDDEN_PLAN_NODES = ("ScriptTransformation", "CallMethodViaReflection")

AGE_GROUPS_BY_COUNTRY = """
    SELECT country, age_group, count(DISTINCT _id) AS active_users, count(DISTINCT email_domain) AS domains
    FROM users_without_pii
    WHERE is_current
    GROUP BY country, age_group
"""


def query_gold(gold_layer: Layer, query: str) -> DataFrame:
    """Run a single SQL query in an isolated session whose only table is the published `users_without_pii`.

    Commands, file paths, catalog tables, scripts and Java calls are rejected. For users who can run arbitrary
    code on the cluster, access to silver and bronze must be restricted with directory permissions.
    """
    query = query.rstrip().removesuffix(";")
    session = gold_layer.spark.newSession()
    for key in _INHERITED_SETTINGS:
        session.conf.set(key, gold_layer.spark.conf.get(key))
    for key in _DISABLED_SETTINGS:
        session.conf.set(key, "false")
    read_latest_gold(Layer(session, gold_layer.root).snapshot()).createTempView(
        GOLD_TABLE
    )
    try:
        # `sql` executes commands eagerly, so verify that the statement is a query first.
        session._jsparkSession.sessionState().sqlParser().parseQuery(query)
    except ParseException as error:
        raise PermissionError(
            f"Only a single, well-formed query can be run: {error}"
        ) from error
    result_df = session.sql(query)
    json.loads(
        result_df._jdf.queryExecution().analyzed().toJSON(),
        object_hook=_reject_unsafe_node,
    )
    return result_df


@dataclass(frozen=True)
class PublishedSnapshot:
    """A consistent snapshot of a gold version and its source silver version, unaffected by later commits."""

    gold_version: int
    silver: DataFrame
    gold: DataFrame

    @classmethod
    def latest(cls, lake: Lake) -> Self:
        gold_snapshot = lake.gold.snapshot()
        gold_df = gold_snapshot.read(GOLD_TABLE)
        return cls(
            gold_snapshot.version,
            lake.silver.snapshot(gold_snapshot.marks[SOURCE_VERSION_KEY]).read(
                SILVER_TABLE
            ),
            gold_df,
        )

    def summary(self) -> DataFrame:
        """Return the row count and active user count for both silver and gold."""
        active_users = F.count_distinct(F.when(F.col("is_current"), F.col("_id")))
        metrics = F.count("*").alias("row_count"), active_users.alias("active_users")
        silver_summary_df, gold_summary_df = (
            df.agg(
                F.lit(self.gold_version).alias("gold_version"),
                F.lit(name).alias("dataset"),
                *metrics,
            )
            for name, df in ((SILVER_TABLE, self.silver), (GOLD_TABLE, self.gold))
        )
        return silver_summary_df.union(gold_summary_df)


def publish_events(
    lake: Lake, events_df: DataFrame, reference_date: date | None = None
) -> PublishedSnapshot:
    """Append events to bronze and rebuild silver and gold, without blocking other appends or readers."""
    with lake.bronze.commit() as commit:
        commit.record(
            BRONZE_TABLE, rows_inserted=commit.append(BRONZE_TABLE, events_df)["rows"]
        )
    refresh(lake, reference_date)
    return PublishedSnapshot.latest(lake)


def _reject_unsafe_node(node: dict) -> dict:
    node_type = str(node.get("class", "")).rpartition(".")[2]
    if node_type in _FORBIDDEN_PLAN_NODES:
        raise PermissionError("Scripts and Java calls cannot be used.")
    # Catalog tables and global views are the only relations whose resolved names have a qualifier.
    if node_type == "SubqueryAlias" and node["identifier"]["qualifier"]:
        raise PermissionError(
            f"Only {GOLD_TABLE} can be read, not {node['identifier']['name']}."
        )
    return node


def gold_ad_hoc_sql(
    spark: SparkSession, data_dir: str, query: str = AGE_GROUPS_BY_COUNTRY
) -> DataFrame:
    """Run an ad hoc SQL query against the published gold table, with no access to silver or bronze."""
    lake = create_lake_from_data_dir(spark, data_dir)
    build_standalone_gold(lake)
    return query_gold(lake.gold, query)


def gold_publish_under_readers(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 2, 1)
) -> DataFrame:
    """Rebuild silver and gold while a reader holds a snapshot, and return summaries of the old and new snapshots.

    The first snapshot contains the events read before `cutoff`; the second adds any remaining events.
    """
    lake = create_scratch_lake(spark)
    events_df = read_bronze(spark, data_dir)
    is_before_cutoff = (F.col("read_ts") < instant(cutoff)).eqNullSafe(True)
    old_snapshot = publish_events(
        lake, events_df.where(is_before_cutoff), REFERENCE_DATE
    )
    new_snapshot = publish_events(
        lake, events_df.where(~is_before_cutoff), REFERENCE_DATE
    )
    return old_snapshot.summary().union(new_snapshot.summary()).distinct()
