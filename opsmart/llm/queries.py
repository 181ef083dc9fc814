"""Queries that apply each corpus operator to a full table in a corpus folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, sha2, size

from opsmart.llm import corpus
from opsmart.llm.corpus import read_documents, read_table
from opsmart.llm.near_duplicates import group_near_duplicates
from opsmart.llm.packing import chunk_documents, pack_pieces
from opsmart.llm.piece_encoding import encode_pieces
from opsmart.llm.pii import find_personal_data, fit_default_span_model
from opsmart.llm.pii_candidates import STRICT_KINDS
from opsmart.llm.quality_classifier import score_quality
from opsmart.llm.quality_rules import apply_quality_rules
from opsmart.llm.secret_scans import FORMAT_KINDS, find_secrets
from opsmart.llm.sketches import MinHash
from opsmart.llm.spans import format_spans
from opsmart.llm.token_counts import TokenLedger, count_tokens
from opsmart.llm.top_k import quantize, top_inner_products
from opsmart.llm.url_filters import apply_url_rules
from opsmart.llm.vocabularies import Vocabulary
from opsmart.sources.literals import create_literal_df
from opsmart.sources.versions import output_folder

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def url_verdicts(
    spark: SparkSession, folder: str, rules: Sequence[tuple[str, str]] = URL_RULES
) -> DataFrame:
    """Return each page's allow/block verdict and the rule applied. URLs that match no rule are allowed."""
    pages_df = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(
        pages_df, create_literal_df(spark, rules, "action string, pattern string")
    ).drop("url")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality. `held_out` labels are excluded from training."""
    scored_df = score_quality(
        read_documents(spark, folder), corpus.quality_model(spark, folder)
    )
    return scored_df.select(
        "doc_id",
        corpus.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        "predicted",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those that match a known format."""
    secrets_df = find_secrets(
        read_documents(spark, folder), Vocabulary.load(corpus.BYTE_TOKENIZER)
    )
    known_format_spans = F.filter("secrets", lambda span: span.kind.isin(*FORMAT_KINDS))
    return secrets_df.select(
        "doc_id", *_span_report(col("secrets"), known_format_spans, FORMAT_KINDS)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    documents_df = read_documents(spark, folder).select("doc_id", "text", "lang")
    return apply_quality_rules(documents_df, lang="lang").drop("text", "lang")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset of each document chunk, with a checksum of its token ids."""
    documents_df = read_documents(spark, folder)
    vocabulary = Vocabulary.load(corpus.WORD_TOKENIZER)
    chunks_df = chunk_documents(
        documents_df,
        vocabulary,
        end_id=corpus.END_OF_DOCUMENT,
        capacity=corpus.SEQUENCE_TOKENS,
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        capacity=corpus.SEQUENCE_TOKENS,
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the spans in a strict format."""
    pii_df = find_personal_data(
        read_documents(spark, folder), fit_default_span_model(spark)
    )
    strict_spans = F.filter("personal_data", lambda span: span.certain)
    return pii_df.select(
        "doc_id", *_span_report(col("personal_data"), strict_spans, STRICT_KINDS)
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded_df = encode_pieces(
        read_documents(spark, folder), Vocabulary.load(corpus.PIECE_TOKENIZER)
    )
    return encoded_df.select("doc_id", "n_pieces", "lossless", "ids")


def near_duplicate_groups(
    spark: SparkSession, folder: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains the document."""
    return group_near_duplicates(read_documents(spark, folder), MinHash(threshold))


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 5, every: int = 50, scale: int = 256
) -> DataFrame:
    """Return the top `k` other vectors by inner product for each vector whose id is a multiple of `every`."""
    vectors_df = read_table(spark, folder, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), scale)
    )
    return top_inner_products(
        vectors_df.filter(col("vec_id") % every == 0), vectors_df, k, skip_own=True
    )


def token_totals(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch: str | None = None,
    tokenizers: Sequence[str] = (corpus.WORD_TOKENIZER, corpus.BYTE_TOKENIZER),
) -> DataFrame:
    """Commit a folder's token counts to the ledger at `output` and return totals by source, language and tokenizer.

    The batch name defaults to the folder unless `batch` is given, so rerunning on the same folder is idempotent.
    """
    ledger = TokenLedger(spark, output_folder(spark, output, "token_totals"))
    counts_df = count_tokens(
        read_documents(spark, folder), [Vocabulary.load(name) for name in tokenizers]
    )
    ledger.commit(batch or folder, counts_df.withColumn("change", lit("insert")))
    return ledger.totals()


def _span_report(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
