"""Shared test data and helpers for the corpus operator tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and  trailing\n\n",
    "no\u00a0break\u2003em\x85next\x1cfile\u2028line",
    "İstanbul ΣΟΦΟΣ Straße e\u0301 \u0301 J\u030c 日本語 😀😀 \x00 \ufeff",
    "<|endoftext|> a<|startoftext|>b <s> ^ ^^ it's 12345",
    "x" * 20_000,
]


def sample_texts(lake_path):
    """Return the texts of a sample corpus, sorted by document ID."""
    return (
        pq.read_table(Path(lake_path) / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def create_documents_df(spark, texts, num_partitions=3):
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def collect_sorted_by_id(df, id_col="doc_id"):
    """Collect the rows as dictionaries, sorted by `id_col`."""
    return sorted(df.toArrow().to_pylist(), key=lambda row: row[id_col])


def generate_random_words(count, seed=0):
    """Generate `count` random words that are unique with high probability."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def generate_random_texts(fragments, count, max_fragments, seed=0):
    """Generate `count` texts, each concatenating up to `max_fragments` randomly chosen `fragments`."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def spans_to_tuples(spans):
    """Convert spans to (kind, start, end) tuples."""
    return [(span["kind"], span["start"], span["end"]) for span in spans]
