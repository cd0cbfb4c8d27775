"""Jobs of the form ``query(spark, data_dir)`` that run each operator on a full table with production settings.

``data_dir`` contains ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``. The tokenizer is loaded from
the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm import html_content, packing, quality, secret_scan, warc
from stayledger.llm.byte_bpe import ByteBpe
from stayledger.llm.decontamination import find_contamination
from stayledger.llm.language_id import fit_identifier, identify_languages
from stayledger.llm.language_model import fit_language_model, score_texts
from stayledger.llm.near_duplicates import near_duplicate_groups
from stayledger.llm.token_counts import count_tokens
from stayledger.runtime.scratch import create_scratch_folder
from stayledger.runtime.sizes import estimate_size_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

_SMALL_TABLE_MB = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. Small single-file tables are repartitioned by id to avoid running in one task."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    size_mb = estimate_size_bytes(df) >> 20
    if not 1 < size_mb <= _SMALL_TABLE_MB or len(df.inputFiles()) > 1:
        return df
    return df.repartition(
        min(size_mb, spark.sparkContext.defaultParallelism), df.columns[0]
    )


def default_tokenizer(spark: SparkSession) -> ByteBpe:
    """Load the tokenizer used for token counting and sequence packing."""
    return ByteBpe.load(spark, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it quotes, with the match position and similarity."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights fitted on the pages that have article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_content.extract_text(pages, html_content.fit_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than ``TOKEN_LIMIT`` tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), default_tokenizer(spark)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in shared scratch space, then read them back and list the records."""
    archive_dir = f"{create_scratch_folder(spark, 'archives')}/pages"
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, captured_at=datetime.now(UTC)
    )
    return warc.extract_pages(warc.read_archives(spark, archive_dir).records).drop(
        "url", "payload"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it passes the base rules and its group's thresholds."""
    results = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return results.withColumn("failed_signals", F.array_join("failed_signals", ","))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the likelihood of each document under a language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, folds=7)
    model = fit_language_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language switches, with a model trained on two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, folds=3)
    n_switches = (
        F.greatest(F.size("spans") - 1, F.lit(0)).cast("long").alias("n_switches")
    )
    predictions = identify_languages(docs, fit_identifier(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_switches
    )


def pack_documents(docs: DataFrame, keep_ids: bool) -> DataFrame:
    """Pack ``docs`` into sequences and return each piece's position and ``ids_crc32``.

    Token ids are shuffled and returned only if ``keep_ids`` is true.
    """
    pieces = packing.tokenize_and_split(
        docs, default_tokenizer(docs.sparkSession), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_cols = ["token_ids"] if keep_ids else []
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).select(
        *metadata_cols, *token_cols
    )
    packed = packing.pack_pieces(pieces, SEQUENCE_TOKENS, packing.shard_count(docs))
    return packed.select(*metadata_cols, "sequence_id", "offset", *token_cols)


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``folds`` equals ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
