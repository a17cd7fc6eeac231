"""The lake's bronze, silver and gold layers and the names of their main tables."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.sources.tables import SCHEMAS, table_path
from annalake.storage.layer import Layer
from annalake.storage.lock import exclusively
from annalake.storage.paths import SharedPath
from annalake.storage.scratch import create_scratch_folder

BRONZE_TABLE = "users_cdc"
SILVER_TABLE = "users"
GOLD_TABLE = "users_without_pii"


class Lake:
    """A medallion lake: CDC events in bronze, user history in silver, and user history without PII in gold.

    Each layer has its own folder, so access can be granted to gold alone and jobs that
    write to different layers never block each other.
    """

    def __init__(self, spark: SparkSession, root: object, **labels: object):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.layers = {
            name: Layer(spark, f"{self.root}/{name}", **labels)
            for name in ("bronze", "silver", "gold")
        }
        self.bronze, self.silver, self.gold = self.layers.values()
        # Contains no user data, only lineage records for scheduled writes to the three layers.
        self.lineage = Layer(spark, f"{self.root}/lineage")

    def labelled(self, **labels: object) -> Lake:
        """Return a handle to this lake that adds labels, such as the run's minute, to every run log record."""
        return Lake(self.spark, self.root, **labels)

    def run_log(self) -> DataFrame:
        """Return the union of all layers' run logs, with a `layer` column identifying the source."""
        logs = (
            layer.run_log().withColumn("layer", F.lit(name))
            for name, layer in self.layers.items()
        )
        return reduce(DataFrame.unionByName, logs)

    def exclusive_run(self) -> AbstractContextManager[None]:
        """Return a context manager that locks the lake for one run; a concurrent run gets `ConcurrentRunError`."""
        return exclusively(self.root / "locks")


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty temporary lake for the lifetime of the application."""
    return Lake(spark, create_scratch_folder(spark, "lake"))


def create_scratch_layer(spark: SparkSession) -> Layer:
    """Create an empty temporary layer for the lifetime of the application."""
    return Layer(spark, create_scratch_folder(spark, "layer"))


def create_lake_from_data_dir(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with bronze seeded from `users_cdc` in `data_dir`. The source is never modified."""
    lake = create_scratch_lake(spark)
    with lake.bronze.commit() as commit:
        commit.adopt(
            BRONZE_TABLE, table_path(data_dir, "users_cdc"), SCHEMAS["users_cdc"]
        )
    return lake
