"""Scan texts for credentials, using a trigram index to prefilter the candidate documents for each rule."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.llm.columns import select_texts
from pulseward.llm.staging import materialise
from pulseward.llm.trigram_index import (
    MATCH_ALL,
    bit_of,
    search,
    segment_of,
    trigram_index,
    trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. The regex must be valid in both Java and Python.

    The secret is the capture ``group``, which must end the match; use a lookahead for trailing context.
    A match whose secret is shorter than ``min_length`` consumes its text but is not reported. The
    reported span covers the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def __post_init__(self):
        if re.match(self.pattern, ""):
            raise ValueError(f"the pattern of {self.kind} matches the empty text")


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Additional rules for publicly documented credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer\x20+([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
    SecretRule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
)

STANDARD_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = STANDARD_RULES,
    index: DataFrame | None = None,
    text_key: Column | None = None,
) -> DataFrame:
    """Return one row per secret: ``doc_id, kind, rule_no, start, end``.

    Offsets are zero-based code point positions, and ``end`` is exclusive.

    Each rule's pattern is compiled to a Boolean trigram query. Intersecting the posting lists gives
    its candidate documents, and only those are scanned. A rule without a required trigram is run
    against all documents. ``index`` is a precomputed ``trigram_index`` that must cover the documents.

    Matches of one rule are leftmost and non-overlapping; matches of different rules may overlap. Null
    and empty texts have no matches. Duplicate rows are reported once, and rows with a null id are
    skipped. If ids can be duplicated or null, pass ``text_key``, an expression over ``text`` such as
    its hash. It is returned after ``doc_id`` to distinguish rows, and rows with a null id are then
    scanned too.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    has_id = F.col("doc_id").isNotNull()
    if text_key is None:
        texts_df = (
            select_texts(docs).filter(has_id).withColumn("text_key", F.xxhash64("text"))
        )
        key_cols = ["doc_id"]
    else:
        texts_df = select_texts(docs).withColumn("text_key", text_key)
        key_cols = ["doc_id", "text_key"]
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    is_candidate = dict.fromkeys(rules, F.lit(True))
    if queries:
        candidates_df = search(
            trigram_index(docs) if index is None else index, list(queries.values())
        )
        texts_df = texts_df.withColumn("segment", segment_of(F.col("doc_id")))
        texts_df = texts_df.join(
            materialise(candidates_df, "secret-candidates"), "segment", "left"
        )
        for query_idx, rule in enumerate(queries):
            is_candidate[rule] = ~has_id | (
                F.col("candidates")[query_idx].bitwiseAND(bit_of(F.col("doc_id"))) != 0
            )

    matches = F.array(
        *(F.when(is_candidate[rule], _match_lengths(rule)) for rule in rules)
    )
    lengths_df = (
        texts_df.select(
            "doc_id", "text_key", F.posexplode(matches).alias("rule_no", "matches")
        )
        .select(
            "doc_id",
            "text_key",
            "rule_no",
            F.posexplode("matches").alias("match_no", "lengths"),
        )
        .select("doc_id", "text_key", "rule_no", "match_no", "lengths.*")
        .distinct()
    )
    match_window = Window.partitionBy("doc_id", "text_key", "rule_no").orderBy(
        "match_no"
    )
    rule_no = F.col("rule_no")
    is_whole_match = F.lit([rule.whole_match for rule in rules])[rule_no]
    return (
        lengths_df.withColumn(
            "end", F.sum(F.col("gap") + F.col("match")).over(match_window)
        )
        .filter(F.col("secret") >= F.lit([rule.min_length for rule in rules])[rule_no])
        .select(
            *key_cols,
            F.lit([rule.kind for rule in rules])[rule_no].alias("kind"),
            "rule_no",
            (
                F.col("end")
                - F.when(is_whole_match, F.col("match")).otherwise(F.col("secret"))
            ).alias("start"),
            "end",
        )
    )


def _match_lengths(rule: SecretRule) -> Column:
    """Return the lengths of the preceding gap, full match and secret for each match, or null if nothing matches."""
    parts = {
        "gap": F.split("text", rule.pattern),
        "match": F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        "secret": F.regexp_extract_all("text", F.lit(rule.pattern), rule.group),
    }
    lengths = [
        F.transform(part, lambda text: F.length(text)).alias(name)
        for name, part in parts.items()
    ]
    return F.when(F.col("text").rlike(rule.pattern), F.arrays_zip(*lengths))
