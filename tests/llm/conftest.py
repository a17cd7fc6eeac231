"""Tokenizer and edge-case table fixtures for the corpus operator tests."""

import duckdb
import pytest
from pyspark.sql import functions as F

from annalake.llm import settings
from annalake.llm.packing import ByteLevelTokenizer

# Names that collide with the operators' output or intermediate columns, ignoring case, and names that need quoting.
CLASHING_NAMES = (
    *(
        "document",
        "Dropped",
        "lines",
        "n_lines",
        "n_dropped",
        "ids",
        "n_tokens",
        "decoded",
        "draw",
        "BUCKET",
        "shard",
    ),
    *(
        "slot",
        "lang_pred",
        "score",
        "accepted",
        "piece",
        "length",
        "offset",
        "number",
        "part",
        "block",
        "node",
    ),
    *(
        "fingerprint",
        "verdict",
        "kept",
        "n_words",
        "measure_text",
        "key",
        "_salt",
        "carried_1",
        "a.b",
        "odd`name",
    ),
)


@pytest.fixture(scope="session")
def tokenizer():
    return ByteLevelTokenizer(settings.tokenizer_path(settings.TOKENIZER_FILE))


@pytest.fixture(scope="session")
def with_clashing_columns():
    return lambda df: df.select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES)
    )


@pytest.fixture(scope="session")
def sql_over():
    """Return a function that runs DuckDB SQL against a DataFrame registered as the table `documents`."""

    def run_query(docs, statement: str):
        with duckdb.connect() as connection:
            connection.register("documents", docs.toArrow())
            return connection.sql(statement).to_arrow_table()

    return run_query


@pytest.fixture
def as_data_dir(tmp_path):
    """Return a function that writes a DataFrame as a Parquet table in a data folder and returns the folder's path."""

    def write_table(df, name: str = "documents") -> str:
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
