"""The formats of personal data: certain ones, looser ones that only propose a span, and a span's features.

Every pattern runs in linear time and without recursion, whatever the text.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    transform,
    translate,
    when,
)

from opsmart.llm.frames import let
from opsmart.llm.spans import find_all

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban")


class PiiPattern(NamedTuple):
    """A regex `pattern` whose matches must pass `valid`. It only runs if the prefilter flag named by `clue` is set."""

    kind: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column] = lambda value: lit(True)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(char: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(char, "0123456789", "0246813579"))
            .otherwise(char)
            .cast("int")
        )

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10) == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    chars = regexp_extract_all(
        regexp_replace(value, "^(.{4})(.*)", "$2$1"), lit("[0-9A-Z]"), 0
    )
    return (
        aggregate(
            transform(chars, lambda char: conv(char, 36, 10).cast("int")),
            lit(0),
            update_remainder,
        )
        == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


STRICT_PATTERNS = (
    # Anchor each match to the start of a run of local-part characters or to the end of the previous match.
    PiiPattern(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiPattern(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
    ),
    PiiPattern(
        "card",
        "digit",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        lambda value: (length(_digits(value)) <= 19) & _passes_luhn(value),
    ),
    PiiPattern(
        "phone",
        "digit",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(9, 15),
    ),
)

_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) |\.)"
_MAILBOX = r"[\p{L}\p{N}._%+-]"
_DOMAIN = r"[\p{L}\p{N}-]{1,63}+"


def _numeric_pattern(kind: str, pattern: str) -> PiiPattern:
    """Build a pattern that only matches when not directly preceded or followed by a digit."""
    return PiiPattern(kind, "digit", rf"(?=[(\d])(?<!\d)(?:{pattern})(?!\d)")


CANDIDATE_PATTERNS = (
    PiiPattern(
        "email",
        "at",
        rf"(?<!{_MAILBOX}){_MAILBOX}{{1,64}}+@{_DOMAIN}(?:\.{_DOMAIN}){{1,8}}+",
    ),
    PiiPattern(
        "email",
        "spelt",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}+",
    ),
    _numeric_pattern("ip", r"\d{1,3}+(?:(?:\.|\[\.\])\d{1,3}+){3}"),
    PiiPattern(
        "ip",
        "digit",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
    ),
    _numeric_pattern(
        "card", r"\d{4}(?:[ .-]{0,3}\d{4}){3}|\d{4}[ .-]?\d{6}[ .-]?\d{5}"
    ),
    _numeric_pattern("phone", r"(?:1[ .-])?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"),
    _numeric_pattern("phone", r"(?:\(0\d{1,4}\)|0\d{1,4})(?:[ ./-]?\d){6,11}"),
    _numeric_pattern("ssn", r"\d{3}[ -]?\d{2}[ -]?\d{4}"),
    PiiPattern(
        "iban",
        "digit",
        r"[A-Z](?<!\w\w)[A-Z]\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers or names.
CONTEXT_KEYWORDS = {
    "email": "e?-?mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv[46]|address|host|client|server|login|logged|connect",
    "card": "card|visa|mastercard|amex|credit|debit|carte|karte|kreditkarte|tarjeta",
    "phone": "phone|tel|tél|call|mobile|cell|fax|dial|contact|reach|handy|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
}
NON_PII_KEYWORDS = "order|invoice|isbn|sku|serial|version|build|release|tracking|ticket|part|item|ref|total|price|time|section|id"


def find_matches(text: Column, patterns: Sequence[PiiPattern], flags: Column) -> Column:
    """Return the valid matches of all `patterns` as (`kind`, `match`) structs. Matches may overlap."""

    def match_pattern(pii_pattern: PiiPattern) -> Column:
        matches = F.filter(
            find_all(text, pii_pattern.pattern),
            lambda match: pii_pattern.valid(match.value),
        )
        tagged = transform(
            matches,
            lambda match: struct(
                lit(pii_pattern.kind).alias("kind"), match.alias("match")
            ),
        )
        return when(flags[pii_pattern.clue], tagged)

    return flatten(
        F.filter(
            array(*map(match_pattern, patterns)), lambda matches: matches.isNotNull()
        )
    )


def prefilter_flags(text: Column) -> Column:
    """Compute cheap prefilter flags so that most patterns can be skipped for most texts."""
    has_marker = text.rlike(r"[\[({@](?:(?<= @) |(?:at|AT|dot|DOT)[\])}])")
    is_obfuscated = has_marker | text.contains(" dot ") | text.contains(" DOT ")
    return struct(
        text.contains("@").alias("at"),
        text.rlike("[0-9]").alias("digit"),
        is_obfuscated.alias("spelt"),
    )


def extract_features(candidate: Column) -> Column:
    """Build a feature vector from a candidate's kind, format and surrounding context."""
    kind = candidate.kind
    value = candidate.match.value
    before = candidate.match.before
    after = candidate.match.after

    def keyword_distance(keywords: Column) -> Column:
        """Return the distance in words from the nearest preceding keyword to the candidate, or 99 if there is none."""
        context = regexp_extract(
            before, r"(?isu)^.*(?<!\p{L})((?:" + keywords + ").*)", 1
        )
        return let(
            context,
            lambda ctx: when(ctx != "", regexp_count(ctx, lit(r"\p{L}+"))).otherwise(
                99
            ),
        )

    pii_keyword_distance = coalesce(
        *(
            when(kind == name, keyword_distance(keywords))
            for name, keywords in CONTEXT_KEYWORDS.items()
        )
    )
    is_well_formed = (
        when(kind == "card", _passes_luhn(value) & value.rlike("^[2-6]"))
        .when(kind == "iban", _passes_mod_97(value))
        .when(kind == "ssn", ~value.rlike(r"^(?:000|666|9)|^.{3}\D?00|0000$"))
        .when(
            kind == "phone",
            value.rlike(r"^(?:1\D)?\(?[2-9][0-9]{2}\D{0,2}[2-9]|^\(?0[1-9]|^00[1-9]"),
        )
        .when(
            kind == "email",
            value.rlike(
                r"(?:\.|(?i:dot)\W{1,2})\p{L}{2,12}$(?<!png|jpg|gif|svg|css|js)"
            ),
        )
        .when(
            value.contains(":"),
            value.rlike(r"^\w{4}:.*:.*:")
            & (value.contains("::") | value.rlike("(?::.*){7}")),
        )
        .otherwise(_has_valid_octets(value))
    )
    features = [
        *(kind == name for name in KINDS),
        is_well_formed,
        length(value),
        length(_digits(value)),
        *(
            regexp_count(value, lit(pattern))
            for pattern in ("[0-9]+", " ", "-", r"\.", "[/:]", r"[\[({]", "@")
        ),
        value.rlike(
            r"^[0-3][0-9][./-][01][0-9][./-](?:19|20)[0-9]{2}|^[01][0-9][./-][0-3][0-9][./-](?:19|20)[0-9]{2}"
        ),
        value.rlike("(?i)dot"),
        before.rlike(r"(?:[\p{L}\p{N}_#/]|[\p{L}\p{N}][.,:-])\z"),
        after.rlike(r"^(?:[\p{L}\p{N}_/%]|[.,:-][\p{L}\p{N}])"),
        before.rlike(r"[0-9] \z"),
        after.rlike("^ [0-9]"),
        before.rlike(r"\p{Sc} ?\z") | after.rlike(r"^ ?\p{Sc}"),
        pii_keyword_distance,
        keyword_distance(NON_PII_KEYWORDS),
    ]
    return array(*(feature.cast("double") for feature in features))
