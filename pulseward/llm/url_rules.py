"""URL allow and block rules, indexed by token to avoid testing every rule against every URL.

A rule is a row of ``pattern, action, priority``. A pattern is a host, which also matches its
subdomains, with an optional path prefix: ``example.org/en/``. In both parts, ``*`` is a wildcard
and ``^`` is a token boundary, where a token is a run of ASCII letters and digits. For example,
``*^casino^*`` matches any host containing that token. Hosts are case-insensitive; paths are case-sensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.columns import ascii_lower
from pulseward.llm.staging import materialise
from pulseward.operators.layout import broadcast_if_small

RULE_SCHEMA = "pattern string, action string, priority int"

# Added to every URL's tokens, so rules with no complete token are tested against all URLs.
_CATCH_ALL_TOKEN = ""
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


def split_urls(pages: DataFrame) -> DataFrame:
    """Parse URLs into ``page_id, host, path``. Host and path are empty if the URL is null or lacks ``://``."""

    def extract_part(group: int) -> Column:
        return F.coalesce(
            F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", group), F.lit("")
        )

    url_parts = pages.select(
        "page_id", extract_part(1).alias("host"), extract_part(2).alias("path")
    )
    return url_parts.withColumn("host", ascii_lower(F.col("host")))


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Index each rule by its required ``token`` that occurs in the fewest URLs, and add its ``regex``.

    Any required token would give the same verdicts; the rarest produces the fewest candidates.
    Rules without a pattern or an action are ignored, and a null priority defaults to 0.
    """
    valid_rules = rules.filter((F.col("pattern") != "") & F.col("action").isNotNull())
    rule_tokens = valid_rules.select(
        "pattern",
        "action",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        F.explode(_required_tokens(F.col("pattern"))).alias("token"),
    )
    lookup_tokens = broadcast_if_small(rule_tokens.select("token"), rule_tokens.count())
    token_counts = (
        _explode_tokens(split_urls(pages))
        .join(lookup_tokens, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("pattern", "action", "priority")
        .agg(F.min_by("token", sort_key).alias("token"))
        .withColumn("regex", _pattern_to_regex(F.col("pattern")))
    )


def candidate_rules(pages: DataFrame, index: DataFrame) -> DataFrame:
    """Left join each URL's tokens to the rule index. Unmatched tokens have null rule columns."""
    return _explode_tokens(split_urls(pages)).join(
        broadcast_if_small(index, index.count()), "token", "left"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each page's ``url`` against the rules and return ``page_id, host, path, pattern, priority, verdict``.

    The matching rule with the highest priority applies. Ties are broken by longest pattern, then
    ``block`` over other actions, then the lexicographically last pattern. If no rule matches or there
    are no rules, pattern and priority are null and the verdict is ``default``. Rows are deduplicated,
    and null ids are kept.
    """
    candidates = candidate_rules(
        pages, materialise(index_rules(rules, pages), "url-index")
    )
    is_match = F.regexp_like(F.concat("host", "path"), "regex")
    precedence = F.struct(
        "priority", F.length("pattern"), F.col("action") == "block", "pattern", "action"
    )
    best_matches = candidates.groupBy("page_id", "host", "path").agg(
        F.max(F.when(is_match, precedence)).alias("rule")
    )
    verdict = F.coalesce("rule.action", F.lit(default))
    return best_matches.select(
        "page_id",
        "host",
        "path",
        "rule.pattern",
        "rule.priority",
        verdict.alias("verdict"),
    )


def _explode_tokens(urls: DataFrame) -> DataFrame:
    tokens = F.split(ascii_lower(F.concat("host", "path")), "[^a-z0-9]+")
    return urls.withColumn(
        "token", F.explode(F.array_union(tokens, F.lit([_CATCH_ALL_TOKEN])))
    )


def _required_tokens(pattern: Column) -> Column:
    """Extract the tokens that every matching URL must contain.

    Tokens next to a wildcard or at the end of a path prefix are excluded, as they may be part of a longer token.
    """
    trailing_wildcard = F.when(pattern.contains("/"), "*").otherwise("")
    complete_token_regex = F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)")
    return F.array_append(
        F.regexp_extract_all(
            ascii_lower(F.concat(pattern, trailing_wildcard)), complete_token_regex, 0
        ),
        _CATCH_ALL_TOKEN,
    )


def _pattern_to_regex(pattern: Column) -> Column:
    """Convert a rule pattern to a regex anchored at the start of the concatenated host and path."""

    def translate(part: Column, wildcard_regex: str) -> Column:
        escaped = F.regexp_replace(part, r"[\p{Punct}&&[^*^]]", r"\\$0")
        return F.replace(
            F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY)),
            F.lit("*"),
            F.lit(wildcard_regex),
        )

    host_regex = translate(ascii_lower(F.substring_index(pattern, "/", 1)), "[^/]*")
    path_regex = translate(F.regexp_extract(pattern, "(?s)/.*", 0), ".*")
    return F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"), host_regex, F.lit("(?![^/])"), path_regex
    )
