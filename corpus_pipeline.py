"""From raw documents to packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the corpus directory. Every stage except
the last preserves its input columns, regardless of their names. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py CORPUS OUTPUT
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from opsmart.llm import corpus
from opsmart.llm.near_duplicates import drop_near_duplicates
from opsmart.llm.packing import chunk_documents, pack_pieces
from opsmart.llm.quality_classifier import score_quality
from opsmart.llm.quality_rules import apply_quality_rules
from opsmart.llm.secret_scans import find_secrets
from opsmart.llm.vocabularies import Vocabulary
from opsmart.session import cluster_session
from opsmart.sources.versions import Version, output_folder


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents with null, empty, short, repetitive or non-prose text. Does not deduplicate rows."""
    lang = "document.lang" if "lang" in docs.columns else None
    return (
        apply_quality_rules(_nest_document(docs), lang=lang)
        .filter("kept")
        .select("document.*")
    )


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Does not deduplicate rows.

    Null text is scored as an empty string. The classifier is trained on the labelled documents of the full
    corpus, because few negative examples pass the quality rules.
    """
    scored = score_quality(_nest_document(docs), corpus.quality_model(spark, sf_dir))
    return scored.filter("predicted = 1").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest ID in each cluster.

    Duplicate rows are collapsed to one. Documents with no words are retained.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars`. Keeps all rows; text without secrets is unchanged."""
    scanned = find_secrets(_nest_document(docs), Vocabulary.load(corpus.BYTE_TOKENIZER))
    document = col("document").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = when(size("secrets") > 0, length("redacted")).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return scanned.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into training sequences.

    Returns one row per chunk with its token IDs, sequence and offset. Null text yields only the end-of-document token.
    """
    vocabulary = Vocabulary.load(corpus.WORD_TOKENIZER)
    chunks = chunk_documents(
        docs, vocabulary, end_id=corpus.END_OF_DOCUMENT, capacity=corpus.SEQUENCE_TOKENS
    )
    packed = pack_pieces(chunks, capacity=corpus.SEQUENCE_TOKENS)
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet under `output` and read back by the next stage. Rerunning with the
    same `output` resumes after the last committed stage.
    """
    output = output_folder(spark, output, "corpus_pipeline")
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        version = Version(spark, f"{output}/{name}", name, corpus=sf_dir)
        if not version.committed:
            version.commit(results={"result": stage(spark, docs, sf_dir)})
        docs = version.read("result")
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct alongside `text`, so that operators cannot overwrite input columns."""
    return docs.select(struct("*").alias("document"), "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    arguments = parser.parse_args()
    run(cluster_session(), arguments.corpus, arguments.output)
