"""Allow or block URLs using pattern matching that scales to large rule sets.

Each rule is indexed by whichever of its literal tokens appears in the fewest URLs. An equi-join on a URL's
tokens retrieves its candidate rules, and only their regular expressions are evaluated.

A pattern is a host, optionally followed by a path:

    example.org           the host and all its subdomains
    example.org/es/       the same, where the path starts with /es/
    */ads/*.gif$          `*` matches any text; a trailing `$` anchors to the end of the path or query
    */*?utm_source=       the query is matched as part of the path; the fragment is ignored
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    struct,
    when,
)

from opsmart.llm.frames import ascii_lower, let, columns_except
from opsmart.operators.joins import join_skewed
from opsmart.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20

_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN = r"[a-z0-9]+"
# A token next to a wildcard, or at the unanchored end of a path, may match only part of a URL token.
_WHOLE_TOKEN = r"(?<![a-z0-9*])[a-z0-9]++(?=[^*])"
# Added to every URL's tokens. Used as the join key for rules that have no complete token.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages_df: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the applied `rule` and the `verdict` to each row.

    `rules` has a `pattern` and an `action` ('allow' or 'block'). Rules with a null or any other action are
    ignored, and duplicates are dropped. The longest matching pattern takes precedence. Ties are broken
    in favor of 'block', then alphabetically.

    If no rule matches, `rule` is null and the verdict is `default`. A null URL, or one without '://', has
    an empty host and path. Each input row, including duplicates, produces one output row, and existing
    columns with the same names are replaced. Pass only the columns you need, as the rows may be shuffled.
    """
    targets_df = pages_df.select(_match_target(col(url)).alias("target")).distinct()
    tokens_df = targets_df.select(
        "target", explode(_url_tokens(col("target"))).alias("token")
    )
    matches_df = tokens_df.join(index_rules(rules, tokens_df), "token").filter(
        regexp_like("target", col("regex"))
    )
    precedence = struct(
        -length("pattern"), col("action") != "block", "pattern", "action"
    )
    best_matches_df = matches_df.groupBy("target").agg(F.min(precedence).alias("best"))

    added_columns = ["host", "path", "rule", "verdict"]
    row = struct(
        *columns_except(pages_df, added_columns),
        _extract_host(col(url)).alias("host"),
        _extract_url_part(col(url), 2).alias("path")
    )
    return join_skewed(
        pages_df.select(row.alias("row"), _match_target(col(url)).alias("target")),
        best_matches_df,
        ["target"],
    ).select(
        "row.*",
        col("best.pattern").alias("rule"),
        coalesce("best.action", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Build an index with one row per rule, holding its `regex` and its least frequent `token` in `url_tokens_df`.

    The index gets a broadcast hint if its estimated size is within `BROADCAST_BYTES`. A larger index uses a
    shuffle join, where adaptive query execution splits partitions skewed by common tokens.
    """
    valid_df = rules.filter(
        col("pattern").isNotNull() & col("action").isin("allow", "block")
    )
    valid_df = materialize(valid_df.select("pattern", "action").distinct())
    rule_tokens_df = valid_df.withColumn("token", explode(_rule_tokens(col("pattern"))))
    # Conservative upper bound per index row: three copies of the pattern, plus escapes and fixed overhead.
    estimated_bytes = (
        rule_tokens_df.agg(F.sum(8 * octet_length("pattern") + 128)).first()[0] or 0
    )
    maybe_broadcast = broadcast if estimated_bytes <= BROADCAST_BYTES else lambda df: df

    token_counts_df = (
        url_tokens_df.join(
            maybe_broadcast(rule_tokens_df.select("token")), "token", "left_semi"
        )
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    index_df = (
        join_skewed(rule_tokens_df, token_counts_df, ["token"])
        .groupBy("pattern", "action")
        .agg(F.min(sort_key).token.alias("token"))
    )
    return maybe_broadcast(
        index_df.withColumn("regex", _pattern_to_regex(col("pattern")))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _AFTER_SCHEME, group)


def _extract_host(url: Column) -> Column:
    return ascii_lower(_extract_url_part(url, 1))


def _match_target(url: Column) -> Column:
    """Return the part of a URL that rules are matched against: host, path and query."""
    return concat(
        _extract_host(url), _extract_url_part(url, 2), _extract_url_part(url, 3)
    )


def _url_tokens(target: Column) -> Column:
    return array_union(
        regexp_extract_all(ascii_lower(target), lit(_TOKEN), 0), lit([_CATCH_ALL_TOKEN])
    )


def _rule_tokens(pattern: Column) -> Column:
    normalized_pattern = when(pattern.rlike("[/?]"), pattern).otherwise(
        concat(pattern, lit("/"))
    )
    whole_tokens = array_distinct(
        regexp_extract_all(ascii_lower(normalized_pattern), lit(_WHOLE_TOKEN), 0)
    )
    return let(
        whole_tokens,
        lambda tokens: when(size(tokens) > 0, tokens).otherwise(
            lit([_CATCH_ALL_TOKEN])
        ),
    )


def _pattern_to_regex(pattern: Column) -> Column:
    def glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
        return regexp_replace(escaped, r"\*+", wildcard_regex)

    host_regex = glob_to_regex(
        ascii_lower(regexp_extract(pattern, "^[^/?]*", 0)), "[^/?]*"
    )
    path_regex = glob_to_regex(regexp_extract(pattern, r"(?s)([/?].*?)\$?\z", 1), ".*")
    end_anchor = (
        when(~pattern.rlike("[/?]"), r"(?:[/?]|\z)")
        .when(pattern.endswith("$"), r"(?:\?|\z)")
        .otherwise("")
    )
    return concat(lit(r"(?s)^(?:[^/?]*\.)?"), host_regex, path_regex, end_anchor)
