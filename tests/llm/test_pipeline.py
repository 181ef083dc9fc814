"""Test the pipeline end to end on a corpus with injected test cases."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from opsmart import Version
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id
from tests.llm.test_packing import count_sequences
from tests.llm.test_quality_rules import PROSE
from tests.support.spark import to_multiset, to_tuples

# The credential and the corrupted text are synthetic test data.
INJECTED_DOCUMENTS = {
    10_001: PROSE + " Use password=Zk3vQ8xT1mB7yHc2 there.",
    10_002: PROSE,
    10_003: PROSE.replace("Tuesday", "Friday"),
    10_004: PROSE.replace(" ", "$$$ "),
    **{20_000 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)},
}


def write_corpus(folder, sample_lake, rows):
    """Write the sample labels and the given documents, adding columns whose names collide with operator columns."""
    documents = pa.Table.from_pylist(
        rows, pq.read_schema(Path(sample_lake) / "documents.parquet")
    )
    for name in ("kept", "score", "redacted", "document"):
        documents = documents.append_column(
            name, pa.array(["mine"] * len(rows), pa.string())
        )
    pq.write_table(documents, folder / "documents.parquet")
    pq.write_table(
        pq.read_table(Path(sample_lake) / "labels.parquet"), folder / "labels.parquet"
    )
    return documents


def test_applies_all_stages_and_resumes_after_failure(
    spark, sample_lake, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise RuntimeError("stopped")

    rows = pq.read_table(Path(sample_lake) / "documents.parquet").to_pylist()
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in INJECTED_DOCUMENTS.items()
    ]
    documents = write_corpus(tmp_path, sample_lake, rows)
    stages = corpus_pipeline.STAGES
    output = tmp_path / "output"
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    packed_df = corpus_pipeline.run(spark, str(tmp_path), output)

    results = [Version(spark, output / name).read("result") for name, _ in stages[:-1]]
    assert all(result.columns == documents.column_names for result in results)
    rule_filtered, classified, deduplicated, redacted = (
        {row["doc_id"]: row for row in collect_sorted_by_id(result)}
        for result in results
    )
    assert (
        rule_filtered.keys()
        >= classified.keys()
        > deduplicated.keys()
        == redacted.keys()
    )
    assert classified.keys() & INJECTED_DOCUMENTS.keys() == {10_001, 10_002, 10_003}
    assert deduplicated.keys() & INJECTED_DOCUMENTS.keys() == {10_001}
    assert redacted[10_001]["text"] == PROSE + " Use [ASSIGN] there."
    assert all(row["n_chars"] == len(row["text"]) for row in redacted.values())
    assert all(row["kept"] == row["redacted"] == "mine" for row in redacted.values())

    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(tmp_path / "labels.parquet").to_pylist()
    }
    assert {labels[doc_id] for doc_id in classified.keys() & labels.keys()} == {1}
    assert all(
        doc_id in classified for doc_id in rule_filtered if labels.get(doc_id) == 1
    )
    assert to_multiset(packed_df.filter("piece = 0").select("doc_id")) == to_multiset(
        [(doc_id,) for doc_id in redacted]
    )
    assert count_sequences(packed_df, 4096) > 0


def test_empty_corpus_produces_no_pieces(spark, sample_lake, tmp_path):
    write_corpus(tmp_path, sample_lake, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
