"""Incrementally maintain token totals by source, language and tokenizer version.

Each batch of changes is stored as signed deltas: +1 document and its tokens for every upsert, plus
reversals of earlier entries for the changed documents. Adding these deltas to the previous totals gives
the new totals, so existing text is never retokenized.
"""

import json
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
)

from opsmart.llm.frames import broadcast_if_small, columns_except
from opsmart.llm.piece_encoding import piece_codec
from opsmart.llm.vocabularies import Vocabulary, load_tiktoken_counter, text_encoder
from opsmart.llm.words import to_list_array, text_slices
from opsmart.llm.workers import ship_library
from opsmart.sources.files import Folder
from opsmart.sources.literals import create_literal_df
from opsmart.sources.scratch import scratch_table

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_DOCUMENT_KEYS = ["doc_id", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(
    documents_df: DataFrame, vocabularies: Sequence[Vocabulary], *, text: str = "text"
) -> DataFrame:
    """Return each row once per vocabulary, adding the `tokenizer` version and `n_tokens` for the full text.

    Supports .json, .tiktoken and .model vocabularies. No special tokens are added, and null or empty text
    has 0 tokens. Existing columns with the same names are replaced.
    """
    ship_library(documents_df.sparkSession)
    vocabularies = list(dict.fromkeys(vocabularies))

    @arrow_udf("array<long>")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            counts = np.stack(
                [_count_batch_tokens(texts, vocabulary) for vocabulary in vocabularies],
                axis=1,
            )
            yield to_list_array(
                counts.ravel(), np.arange(len(texts) + 1) * len(vocabularies)
            )

    versions = lit([vocabulary.version for vocabulary in vocabularies])
    exploded_counts = inline(arrays_zip(versions, count_tokens_udf(col(text)))).alias(
        "tokenizer", "n_tokens"
    )
    return documents_df.select(
        *columns_except(documents_df, ["tokenizer", "n_tokens"]), exploded_counts
    )


class TokenLedger:
    """Token count entries and totals stored in `folder`, read as of the latest commit.

    Commits are atomic: each writes its tables under new names and then publishes one numbered manifest.
    Entries are compacted into a single table every `compact_every` batches. If two concurrent writers
    use the same commit number, one fails and can retry.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 16):
        self._spark = spark
        self._compact_every = compact_every
        self._folder = Folder(spark, folder)
        self._commits = Folder(spark, self._folder / "commits")

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return self._latest()["batches"]

    def totals(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` for each non-empty (`source`, `lang`, `tokenizer`) group."""
        return self._read(self._latest()["totals"], _TOTALS_SCHEMA)

    def commit(self, batch: str | int, changes_df: DataFrame) -> bool:
        """Apply a batch unless one with the same name is already committed. Return whether it was applied.

        `changes_df` has `doc_id`, `tokenizer`, `source`, `lang`, `n_tokens` and `change`; other columns are
        ignored. 'insert' and 'revise' both upsert a document's count, source and language for that tokenizer.
        'delete' removes the document and needs only `doc_id` and `tokenizer`.

        Changes to the same document within a batch are deduplicated: 'delete' takes precedence over 'revise',
        then 'insert', with ties broken by the larger count. A null count is treated as 0, and a null source or
        language forms its own group. Rows without an id, a tokenizer or a valid `change` are ignored.
        """
        previous_manifest = self._latest()
        if str(batch) in previous_manifest["batches"]:
            return False
        with scratch_table(_latest_changes(changes_df)) as deduplicated_df:
            deltas_df = deduplicated_df.filter("n_documents = 1")
            if previous_manifest["entries"]:
                deltas_df = deltas_df.unionByName(
                    _reversals(
                        self._read(previous_manifest["entries"], _ENTRIES_SCHEMA),
                        deduplicated_df,
                    )
                )
            entries_table = self._write(
                "entries", _aggregate_net_counts(deltas_df, ["doc_id"])
            )
        totals_table = self._write(
            "totals",
            _aggregate_net_counts(
                self._read(
                    [*previous_manifest["totals"], entries_table], _TOTALS_SCHEMA
                )
            ),
        )
        history_tables = [*previous_manifest["entries"], entries_table]
        if len(history_tables) > self._compact_every:
            history_tables = [
                self._write(
                    "entries",
                    _aggregate_net_counts(
                        self._read(history_tables, _ENTRIES_SCHEMA), ["doc_id"]
                    ),
                )
            ]
        manifest = {
            "batches": [*previous_manifest["batches"], str(batch)],
            "entries": history_tables,
            "totals": [totals_table],
        }
        self._commits.write_text(
            f"{len(manifest['batches']):010d}.json", json.dumps(manifest)
        )
        return True

    def _latest(self) -> dict[str, list[str]]:
        manifest_names = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        return (
            json.loads(self._commits.read_text(manifest_names[-1]))
            if manifest_names
            else {"batches": [], "entries": [], "totals": []}
        )

    def _read(self, table_names: Sequence[str], schema: str) -> DataFrame:
        if not table_names:
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(self._folder / name for name in table_names)
        )

    def _write(self, prefix: str, df: DataFrame) -> str:
        table_name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(self._folder / table_name)
        return table_name


def _count_batch_tokens(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    if vocabulary.name.endswith(".tiktoken"):
        count = load_tiktoken_counter(vocabulary)
        return np.array([count(text) if text else 0 for text in texts.to_pylist()])
    encode = (
        piece_codec(vocabulary).encode
        if vocabulary.name.endswith(".model")
        else text_encoder(vocabulary)
    )
    return np.diff(encode(texts).offsets)


def _latest_changes(changes_df: DataFrame) -> DataFrame:
    """Keep the highest-precedence change per document key. `n_documents` is 1 for upserts and 0 for deletes."""
    precedence = array_position(lit(["insert", "revise", "delete"]), col("change"))
    change = struct(
        precedence.alias("strength"),
        coalesce(col("n_tokens").cast("long"), lit(0)).alias("n_tokens"),
        *(col(name).cast("string").alias(name) for name in ("source", "lang")),
        (col("change") != "delete").cast("long").alias("n_documents"),
    )
    valid_df = changes_df.filter(precedence > 0).select(
        col("doc_id").cast("long"), "tokenizer", change.alias("last")
    )
    deduplicated_df = (
        valid_df.dropna().groupBy(*_DOCUMENT_KEYS).agg(F.max("last").alias("last"))
    )
    return deduplicated_df.select(*_DOCUMENT_KEYS, "last.*").drop("strength")


def _reversals(entries_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Negate the changed documents' existing entries. A small batch's ids are broadcast to avoid a ledger shuffle."""
    changed_ids_df = broadcast_if_small(
        changes_df.select("doc_id").distinct(), changes_df.count()
    )
    matched_df = entries_df.join(changed_ids_df, "doc_id", "left_semi").join(
        changes_df, _DOCUMENT_KEYS, "left_semi"
    )
    return matched_df.withColumns(
        {name: -col(name) for name in ("n_documents", "n_tokens")}
    )


def _aggregate_net_counts(
    entries_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    return (
        entries_df.groupBy(*extra_keys, *_GROUP_KEYS)
        .agg(*sums)
        .filter("n_documents <> 0 OR n_tokens <> 0")
    )
