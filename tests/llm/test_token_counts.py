"""Tests for token counts against the tokenizer libraries, and for ledger totals against a full recount."""

import random
from collections import Counter

import pytest
import regex
import sentencepiece
from tokenizers import Tokenizer

from opsmart.llm import corpus, queries
from opsmart.llm.token_counts import TokenLedger, count_tokens
from opsmart.llm.vocabularies import SPLIT_PATTERN, Vocabulary, rank_encoder
from opsmart.sources.files import Folder
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, sample_texts
from tests.support.spark import to_multiset

CHANGES_SCHEMA = "change string, doc_id long, tokenizer string, source string, lang string, n_tokens long"


def test_counts_match_tokenizer_libraries(spark, sample_lake):
    word_vocab, byte_vocab, piece_vocab = map(
        Vocabulary.load,
        (corpus.WORD_TOKENIZER, corpus.BYTE_TOKENIZER, corpus.PIECE_TOKENIZER),
    )
    tokenizer = Tokenizer.from_buffer(word_vocab.content)
    encoders = {
        word_vocab.version: lambda text: tokenizer.encode(
            text, add_special_tokens=False
        ),
        byte_vocab.version: rank_encoder(byte_vocab).encode_ordinary,
        piece_vocab.version: sentencepiece.SentencePieceProcessor(
            model_proto=piece_vocab.content
        ).encode,
    }
    texts = EDGE_CASE_TEXTS + sample_texts(sample_lake)[:50]
    expected = [
        (doc_id, version, len(encoders[version](text or "")))
        for doc_id, text in enumerate(texts)
        for version in encoders
    ]
    assert to_multiset(
        count_tokens(
            create_documents_df(spark, texts),
            [word_vocab, byte_vocab, piece_vocab, word_vocab],
        ).drop("text")
    ) == to_multiset(expected)


def test_long_whitespace_runs_are_counted_exactly(spark):
    byte_vocab = Vocabulary.load(corpus.BYTE_TOKENIZER)
    whitespace_runs = [
        "\n" * 100_000,
        "\n" * 100_001,
        "\n" * 100_002,
        "\u00a0\n\n " * 30_000,
        "\n" * 100_002 + "\x1c\n",
    ]
    texts = [
        template.format(run)
        for run in whitespace_runs
        for template in ("{0}", "a{0}word", "{0}it's.{0}")
    ]
    expected = [len(rank_encoder(byte_vocab).encode_ordinary(text)) for text in texts]
    for text in (" " * 1_200_000 + "word", "one" + "\n" * 1_200_001 + "two\n"):
        parts = regex.findall(SPLIT_PATTERN, text)
        texts.append(text)
        expected.append(
            sum(
                len(rank_encoder(byte_vocab, "(?s).+").encode_ordinary(part))
                for part in parts
            )
        )
    counts_df = count_tokens(create_documents_df(spark, texts), [byte_vocab])
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(
        list(enumerate(expected))
    )


def test_totals_match_full_recount_after_each_batch(spark, tmp_path):
    rng, expected_state = random.Random(0), {}
    value_pools = (["web", "books", None], ["en", None], range(99))
    for batch_id in range(5):
        changes = [
            (
                rng.choice(["insert", "revise", "delete"]),
                *key,
                *map(rng.choice, value_pools),
            )
            for key in rng.sample(
                [(doc_id, version) for doc_id in range(30) for version in ("v1", "v2")],
                35,
            )
        ]
        for change_type, doc_id, version, *values in changes:
            expected_state[doc_id, version] = (
                None if change_type == "delete" else values
            )
        doc_counts, token_counts = Counter(), Counter()
        for (_, version), values in expected_state.items():
            if values:
                doc_counts[*values[:2], version] += 1
                token_counts[*values[:2], version] += values[2]
        ledger = TokenLedger(spark, tmp_path, compact_every=2)
        assert ledger.commit(batch_id, spark.createDataFrame(changes, CHANGES_SCHEMA))
        assert to_multiset(ledger.totals()) == to_multiset(
            [
                (*group, count, token_counts[group])
                for group, count in doc_counts.items()
            ]
        )


def test_batch_is_committed_exactly_once_across_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    ledger = TokenLedger(spark, tmp_path)
    first_df = spark.createDataFrame(
        [("insert", 1, "v1", "web", "en", 10)], CHANGES_SCHEMA
    )
    second_df = spark.createDataFrame(
        [("revise", 1, "v1", "web", "en", 4)], CHANGES_SCHEMA
    )
    assert ledger.commit("first", first_df)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_text", fail_write)
        ledger.commit("second", second_df)
    assert to_multiset(ledger.totals()) == to_multiset([("web", "en", "v1", 1, 10)])
    assert (
        ledger.commit("second", second_df)
        and not ledger.commit("second", second_df)
        and not ledger.commit("first", first_df)
    )
    assert to_multiset(ledger.totals()) == to_multiset(
        [("web", "en", "v1", 1, 4)]
    ) and ledger.batches() == ["first", "second"]


def test_ledger_handles_empty_duplicate_conflicting_and_invalid_changes(
    spark, tmp_path
):
    rows = [("insert", 1, "v", "a", "en", 5)] * 2 + [
        ("insert", 2, "v", "a", "en", 9),
        ("revise", 2, "v", "a", "en", 1),
    ]
    rows += [
        ("insert", 3, "v", "b", "en", 9),
        *(("delete", doc_id, "v", None, None, None) for doc_id in (3, 4)),
    ]
    rows += [("revise", 5, "v", None, None, None)]
    rows += [("insert", None, "v", "a", "en", 9), ("insert", 6, None, "a", "en", 9)]
    rows += [(None, 7, "v", "a", "en", 9), ("upsert", 8, "v", "a", "en", 9)]
    changes_df = spark.createDataFrame(rows, CHANGES_SCHEMA).selectExpr(
        "*", "7 AS n_documents", "7 AS last", "7 AS strength"
    )
    ledger = TokenLedger(spark, tmp_path)
    assert (
        ledger.totals().isEmpty()
        and ledger.commit("nothing", changes_df.limit(0))
        and ledger.totals().isEmpty()
    )
    ledger.commit("odd", changes_df)
    assert to_multiset(ledger.totals()) == to_multiset(
        [("a", "en", "v", 2, 6), (None, None, "v", 1, 0)]
    )


def test_recommitting_corpus_is_idempotent(spark, sample_lake, tmp_path):
    totals = to_multiset(queries.token_totals(spark, sample_lake, tmp_path))
    assert sum(row[3] for row in totals) == 2 * len(sample_texts(sample_lake))
    assert to_multiset(queries.token_totals(spark, sample_lake, tmp_path)) == totals
    assert (
        to_multiset(queries.token_totals(spark, sample_lake, tmp_path, batch="recount"))
        == totals
    )
