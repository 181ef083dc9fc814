"""Detect credentials in text using known formats and the characters-per-token ratio.

A BPE vocabulary averages three or more characters per token on words and names, but close to one on
random strings. A low ratio therefore identifies keys whose format no pattern covers.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from opsmart.llm.frames import let, with_fields
from opsmart.llm.spans import redact
from opsmart.llm.vocabularies import Vocabulary, rank_encoder
from opsmart.llm.words import text_slices
from opsmart.llm.workers import ship_library

FORMAT_KINDS = ("assign", "access", "hex")
KINDS = (*FORMAT_KINDS, "random")

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_MIN_CANDIDATE_CHARS = 16
_SECRET_CANDIDATE = re.compile(
    rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{_MIN_CANDIDATE_CHARS},}}+={{0,2}}"
)

# Known false positives: strings that look random to a tokenizer but are not secrets.
_KNOWN_NON_SECRET = re.compile(
    r"""
      (?:[a-z0-9]{1,12}[-_/]|0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
    | (?:md5|sha1|sha256|sha384|sha512)-.+                              # integrity digest
    | .*[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}.*                   # UUID
    | (?-i:[0-7][0-9A-HJKMNP-TV-Z]{25})                                 # ULID
    | (?-i:Qm[1-9A-HJ-NP-Za-km-z]{44}|bafy[a-z2-7]{55})                 # content identifier
    | (?-i:[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{8,}[A-Z]?[0-9]*)             # bank account
    | [0-9TZ+/_-]+                                                      # number or time
    """,
    re.VERBOSE | re.IGNORECASE,
)
_DIGEST_LABEL = re.compile(
    r"(?:md5|sha-?[0-9]+|digest|checksum|integrity|etag|;base64)\W{1,4}\Z",
    re.IGNORECASE,
)
_LABEL_CHARS = 16
# One segment of a name or path: a word, a number, a word with a number, or words in camel case.
_CAMEL_CASE = r"[a-z]*+(?:[0-9]{0,3}[A-Z]{1,4}[a-z]{2,}+)++[A-Z]{0,4}"
_NAME_PART = re.compile(rf"[0-9]*+(?:[a-z]*+|[A-Z]++|{_CAMEL_CASE})[0-9]*+[a-z]?")
_PART_SEPARATOR = re.compile(r"[+/_=-]")


def find_secrets(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    min_chars: int = 20,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Scan each full text and add `secrets` (spans sorted by start and kind) and `redacted` (the masked text).

    Three kinds are detected by format: 'assign' (a value of 12 or more characters assigned to a name such as
    password or token), 'access' (a cloud access key id) and 'hex' (16 or more lowercase hex digits).
    A 'random' span is a run of at least `min_chars` key characters that is not a known digest, identifier,
    name or path, and averages fewer than `max_chars_per_token` with the .tiktoken `vocabulary`. Spans of
    different kinds may overlap, but a random span is never fully contained in another span.

    Null or empty text has no spans and is left unchanged. Each input row, including duplicates, produces one
    output row, without a shuffle. Existing columns with the same names are replaced.
    """
    if min_chars < _MIN_CANDIDATE_CHARS:
        raise ValueError(
            f"Below {_MIN_CANDIDATE_CHARS} characters, token counts do not tell random strings from words."
        )
    ship_library(documents_df.sparkSession)

    @arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan_secrets_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = rank_encoder(vocabulary)
        for texts in text_slices(batches):
            spans_per_text = [
                _find_secret_spans(value or "", encoder, min_chars, max_chars_per_token)
                for value in texts.to_pylist()
            ]
            yield pa.array(spans_per_text, _SPANS)

    def build_output_struct(spans: Column) -> Column:
        return struct(
            spans.alias("secrets"), redact(col(text), spans).alias("redacted")
        )

    return with_fields(
        documents_df, let(scan_secrets_udf(col(text)), build_output_struct)
    )


def _find_secret_spans(
    text: str, encoder: tiktoken.Encoding, min_chars: int, max_chars_per_token: float
) -> list[tuple]:
    assignments = _ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
    assignment_spans = [
        match.span() for match in assignments if len(match[2]) >= _MIN_ASSIGNED_CHARS
    ]
    spans = [("assign", *span) for span in assignment_spans]
    covered_spans = {
        candidate.span()
        for span in assignment_spans
        for candidate in _SECRET_CANDIDATE.finditer(text, *span)
    }
    # The other three kinds always fall within a single candidate, so one pass over the text covers them all.
    for candidate in _SECRET_CANDIDATE.finditer(text):
        for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
            for match in pattern.finditer(text, *candidate.span()):
                spans.append((kind, *match.span()))
                covered_spans.add(match.span())
        if (
            len(candidate[0]) >= min_chars
            and candidate.span() not in covered_spans
            and not _is_known_non_secret(candidate)
        ):
            if len(candidate[0]) < max_chars_per_token * _count_tokens(
                candidate[0], encoder
            ):
                spans.append(("random", *candidate.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _is_known_non_secret(candidate: re.Match) -> bool:
    return bool(
        all(map(_NAME_PART.fullmatch, _PART_SEPARATOR.split(candidate[0])))
        or _KNOWN_NON_SECRET.fullmatch(candidate[0])
        or _DIGEST_LABEL.search(
            candidate.string,
            max(candidate.start() - _LABEL_CHARS, 0),
            candidate.start(),
        )
    )


def _count_tokens(text: str, encoder: tiktoken.Encoding, chunk_size: int = 512) -> int:
    """Count tokens in chunks, since BPE merging can take quadratic time on a long unbroken string."""
    return sum(
        len(encoder.encode_ordinary(text[start : start + chunk_size]))
        for start in range(0, len(text), chunk_size)
    )
