"""Table readers and shared job settings for a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from opsmart.llm.quality_classifier import QualityModel, train_quality_model
from opsmart.sources.files import Folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE_TOKENIZER = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

_SINGLE_PARTITION_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table such as `documents`, `labels`, `pages` or `embeddings` from a Parquet file or directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning a single small file across all cores to avoid running in one task."""
    documents = read_table(spark, folder, "documents")
    files = documents.inputFiles()
    if (
        len(files) == 1
        and Folder(spark, f"{folder}/documents.parquet").size()
        <= _SINGLE_PARTITION_BYTES
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout split, whose labels are never used for training."""
    return crc32(doc_id.cast("string")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a classifier on the corpus's quality labels, excluding the holdout split."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(col("doc_id")))
    return train_quality_model(
        read_table(spark, folder, "documents"), labels, label="quality"
    )
