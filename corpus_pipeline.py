"""From raw documents to packed training sequences: filter, deduplicate, tokenise and pack.

Each stage consumes the full output of the previous one. All but the last preserve their input columns,
regardless of column names. See each operator for how it handles nulls, duplicate rows and empty tables.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py hdfs:///corpus hdfs:///pieces
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.llm import settings
from annalake.llm.language_id import identify_languages, train_language_model
from annalake.llm.line_dedup import drop_duplicate_lines
from annalake.llm.packing import ByteLevelTokenizer, pack_documents
from annalake.llm.quality import evaluate_quality
from annalake.llm.queries import read_corpus_table
from annalake.llm.simhash import drop_near_duplicates
from annalake.session import build_session
from annalake.storage.scratch import create_scratch_folder, scratch_scope

_USED_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return _apply_preserving_columns(
        docs, lambda df: evaluate_quality(df).where("kept")
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, and drop texts that are ambiguous or have no letters."""
    return _apply_preserving_columns(
        docs,
        lambda df: identify_languages(df, train_language_model(df)).where("accepted"),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many documents and update `n_chars`. No documents are dropped."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        cleaned_df = drop_duplicate_lines(df)
        if "n_chars" not in df.columns:
            return cleaned_df
        n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        return cleaned_df.withColumn("n_chars", n_chars)

    return _apply_preserving_columns(docs, deduplicate_lines)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each group of SimHash near-duplicates."""
    return _apply_preserving_columns(
        docs, lambda df: drop_near_duplicates(df, shingle_words=3, max_distance=2)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents, and return each piece with its token ids and position in a training sequence."""
    tokenizer = ByteLevelTokenizer(settings.tokenizer_path(settings.TOKENIZER_FILE))
    return pack_documents(
        docs, tokenizer, settings.SEQUENCE_TOKENS, settings.END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_clear_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result in shared scratch space."""
    docs = read_corpus_table(spark, sf_dir)
    previous_folder = None
    for stage_name, stage_fn in STAGES:
        folder = create_scratch_folder(spark, stage_name)
        with scratch_scope():
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(folder.uri)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result_df.schema).parquet(folder.uri)
        previous_folder = folder
    return docs


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator, temporarily aliasing pass-through columns so its output columns cannot overwrite them."""
    aliases = [
        name if name in _USED_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the configured cluster",
    )
    args = parser.parse_args()
    run(build_session(args.local_cores), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
