"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.llm import settings
from annalake.llm.bpe import Vocabulary, encode_documents
from annalake.llm.chat import format_conversations, parse_conversations
from annalake.llm.columns import text_or_empty
from annalake.llm.embedding_dedup import embedding_groups
from annalake.llm.language_id import identify_languages, train_language_model
from annalake.llm.line_dedup import drop_duplicate_lines
from annalake.llm.lm_scoring import score_documents
from annalake.llm.packing import ByteLevelTokenizer, pack_documents
from annalake.llm.quality import REPEATED_WORDS, TOO_SHORT, evaluate_quality
from annalake.llm.sharding import write_shards
from annalake.llm.simhash import simhash_groups
from annalake.llm.text_measures import (
    N_DUP_LINES,
    N_REPEAT_WORDS,
    N_SYMBOLS,
    N_WORDS,
    WORD_CHARS,
)
from annalake.sources.tables import table_path
from annalake.storage.scratch import create_scratch_folder

# Reference DuckDB SQL over `documents` for the expected results of `deduplicated_lines` and `quality_verdicts`.
DEDUPLICATED_LINES_SQL = (
    resources.files(__package__) / "sql/deduplicated_lines.sql"
).read_text("utf-8")
QUALITY_VERDICTS_SQL = (
    resources.files(__package__) / "sql/quality_verdicts.sql"
).read_text("utf-8")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in three or more documents, and return each document's line counts and digest."""
    cleaned = drop_duplicate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode every document, and return digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.read(
        settings.tokenizer_path(settings.RANK_FILE, tokenizer_dir)
    )
    return encode_documents(
        read_corpus_table(spark, data_dir), vocabulary, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = settings.SHARDS
) -> DataFrame:
    """Write the documents in random order to shards balanced by row count, and return each one's shard and slot."""
    written = write_shards(
        read_corpus_table(spark, data_dir),
        create_scratch_folder(spark, "shards").uri,
        shards,
    )
    return written.select(
        "doc_id",
        # Record size is the text's length in bytes plus an eight-byte id.
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents, and return the prediction for every document."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    predictions = identify_languages(
        docs, train_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "ambiguous",
        F.col("accepted").alias("kept"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and return the position and checksum of every piece."""
    tokenizer = ByteLevelTokenizer(
        settings.tokenizer_path(settings.TOKENIZER_FILE, tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir)
    return pack_documents(
        docs,
        tokenizer,
        settings.SEQUENCE_TOKENS,
        settings.END_OF_DOCUMENT_ID,
        with_ids=False,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an n-gram model on 90% of the documents, and return every document's log probability."""
    return score_documents(read_corpus_table(spark, data_dir), held_out=_in_fold(0, 10))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings per label by cosine similarity, and return every vector's links and group."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def formatted_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training, parse them back, and return digests of the parsed turns and loss text."""
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parse_conversations(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within Hamming distance 2, and return every document's group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on every document, and return the pass/fail result with the base measures."""
    base_measures = (N_WORDS, WORD_CHARS, N_SYMBOLS, N_DUP_LINES, N_REPEAT_WORDS)
    is_too_short, is_repetitive = (
        rule.fails(*(F.col(measure.name) for measure in rule.needs))
        for rule in (TOO_SHORT, REPEATED_WORDS)
    )
    return evaluate_quality(
        read_corpus_table(spark, data_dir), report=base_measures
    ).select(
        "doc_id",
        *(F.col(measure.name).cast("long") for measure in base_measures),
        (is_too_short | is_repetitive).alias("base_failed"),
        "kept",
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a document to `fold` of `n_folds`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
