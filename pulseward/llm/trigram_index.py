"""An inverted trigram index, searched with Boolean queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Both texts and patterns are
case-folded and only ASCII trigrams are queried, so false positives are possible but false negatives are not.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.columns import select_texts_with_id

# Exact-match sets and character classes larger than these limits are not selective enough to expand.
_MAX_EXACT_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8
_BYTES_PER_STEP = 1 << 16


@dataclass(frozen=True)
class AllOf:
    """An AND query that matches if every part matches. Each part is a trigram or a subquery."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """An OR query that matches if any part matches."""

    parts: frozenset


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> AllOf:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _analyse_sequence(syntax.parse(pattern))[1]


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(queries: Iterable[AllOf]) -> AllOf:
    return AllOf(frozenset().union(*(query.parts for query in queries)))


def _any_of(queries: Iterable[AllOf]) -> AllOf:
    alternatives = set(queries)
    minimal_queries = [
        query
        for query in alternatives
        if not any(other.parts < query.parts for other in alternatives)
    ]
    return (
        minimal_queries[0]
        if len(minimal_queries) == 1
        else AllOf(frozenset([AnyOf(frozenset(minimal_queries))]))
    )


def _query_from_strings(exact_strings: set[str]) -> AllOf:
    return _any_of(
        AllOf(frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in exact_strings
    )


def _analyse_sequence(nodes: Iterable) -> tuple[set[str] | None, AllOf]:
    """Return a node sequence's exact-match set (None if unknown or too large) and its trigram query."""
    current_strings, required_queries, is_exact = {""}, [], True
    for exact_strings, query in _analyse_nodes(nodes):
        if (
            exact_strings
            and len(current_strings) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            current_strings = {
                prefix + suffix
                for prefix in current_strings
                for suffix in exact_strings
            }
        else:
            required_queries += [_query_from_strings(current_strings), query]
            current_strings, is_exact = exact_strings or {""}, False
    return current_strings if is_exact else None, _all_of(
        [*required_queries, _query_from_strings(current_strings)]
    )


def _analyse_nodes(nodes: Iterable) -> Iterator[tuple[set[str] | None, AllOf]]:
    for opcode, value in nodes:
        if opcode in (syntax.LITERAL, syntax.IN):
            yield _expand_char_class(
                value if opcode is syntax.IN else [(opcode, value)]
            ), MATCH_ALL
        elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            yield {""}, MATCH_ALL
        elif opcode is syntax.SUBPATTERN:
            yield from _analyse_nodes(value[-1])
        elif opcode is syntax.BRANCH:
            yield _analyse_alternation(value[1])
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            min_repeats, max_repeats, body = value
            # Repetitions beyond the third add no new trigrams.
            yield from _analyse_nodes(list(body) * min(min_repeats, 3))
            if (min_repeats, max_repeats) == (0, 1):
                yield _analyse_alternation([[], body])
            elif max_repeats > min(min_repeats, 3):
                yield None, MATCH_ALL
        else:
            yield None, MATCH_ALL


def _analyse_alternation(branches: Sequence) -> tuple[set[str] | None, AllOf]:
    exact_sets, queries = zip(*map(_analyse_sequence, branches), strict=True)
    return set().union(*exact_sets) if all(exact_sets) else None, _any_of(queries)


def _expand_char_class(members: Sequence) -> set[str] | None:
    code_points: set[int] = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        first, last = value if opcode is syntax.RANGE else (value, value)
        if last > 127:
            return None
        code_points.update(range(first, last + 1))
    folded = {chr(code_point).lower() for code_point in code_points}
    return folded if len(folded) <= _MAX_CHAR_CLASS_SIZE else None


def segment_of(doc_id: Column) -> Column:
    """Return a document's segment, a range of 64 consecutive ids whose postings share one bitmap."""
    return F.shiftright(doc_id, 6)


def bit_of(doc_id: Column) -> Column:
    """Return a document's bitmask within its segment."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(doc_id, 64).cast("int")
    )


def trigram_index(docs: DataFrame) -> DataFrame:
    """Build ``trigram, segment, docs`` postings for every byte trigram in the lower-cased texts.

    The ``docs`` column is a per-segment bitmap, so rows stay small even for very common trigrams.
    Write the index out to reuse it for future rules; postings for new documents can be appended.
    If it is not materialised, only the trigrams that a search needs are indexed.
    """
    doc_id = F.col("doc_id")
    last_start = F.length("bytes") - 2
    lowercased_docs = select_texts_with_id(docs).select(
        segment_of(doc_id).alias("segment"),
        bit_of(doc_id).alias("bit"),
        F.lower("text").cast("binary").alias("bytes"),
    )
    chunk_starts = F.when(
        last_start > 0, F.sequence(F.lit(1), last_start, F.lit(_BYTES_PER_STEP))
    )
    trigram_starts = F.sequence(
        "step", F.least(F.col("step") + (_BYTES_PER_STEP - 1), last_start)
    )
    return (
        lowercased_docs.withColumn("step", F.explode(chunk_starts))
        .withColumn("start", F.explode(trigram_starts))
        .groupBy(F.substring("bytes", F.col("start"), 3).alias("trigram"), "segment")
        .agg(F.bit_or("bit").alias("docs"))
    )


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``segment, candidates``, with one bitmap of candidate documents per query.

    Segments with no candidates are omitted. Each query must require at least one trigram.
    """
    query_trigrams = sorted(set().union(*map(trigrams_of, queries)))
    column_names = {
        trigram: f"postings_{i}" for i, trigram in enumerate(query_trigrams)
    }
    trigram = F.col("trigram").cast("string")
    postings = [
        F.bit_or(F.when(trigram == text, F.col("docs")).otherwise(0)).alias(
            column_names[text]
        )
        for text in query_trigrams
    ]

    def build_bitmap(query: Query) -> Column:
        if isinstance(query, str):
            return F.col(column_names[query])
        if isinstance(query, AllOf):
            return reduce(
                lambda left, right: left.bitwiseAND(right),
                map(build_bitmap, query.parts),
            )
        return reduce(
            lambda left, right: left.bitwiseOR(right), map(build_bitmap, query.parts)
        )

    return (
        index.filter(trigram.isin(query_trigrams))
        .groupBy("segment")
        .agg(*postings)
        .select("segment", F.array(*map(build_bitmap, queries)).alias("candidates"))
        .filter(F.exists("candidates", lambda bitmap: bitmap != 0))
    )
