"""Token counting with a persistent cache keyed by text content and tokenizer version."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.arrays import iter_text_blocks
from pulseward.llm.columns import select_texts_with_id, sha256
from pulseward.llm.staging import Staging, materialise
from pulseward.sources.tables import read_output

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"


@dataclass(frozen=True)
class TokenCounter:
    """A serialised ``tokenizers`` definition or SentencePiece model, shipped to executors with the tasks."""

    definition: bytes
    is_sentencepiece: bool

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Read a ``.json`` or ``.model`` tokenizer file on the driver."""
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(file.read_bytes(), file.suffix == ".model")

    @property
    def digest(self) -> str:
        """SHA-256 digest of the tokenizer definition and its library's name and version."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.definition
        ).hexdigest()

    def load(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens without truncation, padding or special tokens."""
        if self.is_sentencepiece:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache_path: str,
    normalise: Callable[[Column], Column] = F.make_valid_utf8,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each normalised text, using the cache at ``cache_path``.

    Cached counts are joined on the content and tokenizer digests. Cache misses are deduplicated,
    tokenized and appended to the cache. Texts are shuffled at most once, and not at all if nearly
    all of them are hits or nearly all are misses. The cache supports one writer at a time;
    duplicate entries are harmless. The default normalisation only repairs invalid UTF-8, so counts
    reflect the original text.

    Null and empty texts have 0 tokens. Duplicate rows are preserved, rows with a null id are
    dropped, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    texts = select_texts_with_id(docs).withColumn("text", normalise(F.col("text")))
    join_keys = ["content_digest", "tokenizer_digest"]
    digests = [
        sha256(F.col("text")).alias("content_digest"),
        F.lit(counter.digest).alias("tokenizer_digest"),
    ]

    def read_cache() -> DataFrame:
        return read_output(spark, cache_path, CACHE_SCHEMA).filter(
            F.col("tokenizer_digest") == counter.digest
        )

    with Staging(spark) as staging:
        doc_digests = staging.table(
            texts.select("doc_id", F.octet_length("text").alias("n_bytes"), *digests)
        )
        distinct_digests = doc_digests.groupBy(*join_keys).agg(
            F.min("doc_id").alias("doc_id")
        )
        cache_misses = staging.table(
            distinct_digests.join(read_cache(), join_keys, "left_anti").select("doc_id")
        )
        if miss_count := cache_misses.count():
            # Join on the smaller set of ids, since texts are not shuffled if the ids can be broadcast.
            if 2 * miss_count <= doc_digests.count():
                uncached_texts = texts.join(cache_misses, "doc_id", "left_semi")
            else:
                skipped_ids = staging.table(
                    doc_digests.select("doc_id").join(
                        cache_misses, "doc_id", "left_anti"
                    )
                )
                uncached_texts = texts.join(skipped_ids, "doc_id", "left_anti")
            _count_uncached_tokens(
                uncached_texts.select("text", *digests), counter
            ).write.parquet(cache_path, "append", "tokenizer_digest")

        counts = staging.table(
            read_cache()
            .join(distinct_digests, join_keys, "left_semi")
            .dropDuplicates(join_keys)
        )
        result = doc_digests.join(counts, join_keys).select(
            "doc_id", F.col("n_bytes").cast("long"), "n_tokens"
        )
        return materialise(result, "token-counts")


def _count_uncached_tokens(
    uncached_texts: DataFrame, counter: TokenCounter
) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_fn = None
        for block in iter_text_blocks(batches):
            count_fn = count_fn or counter.load()
            counts = pa.array(map(count_fn, block["text"].to_pylist()), pa.int64())
            yield block.drop_columns("text").add_column(1, "n_tokens", counts)

    return uncached_texts.mapInArrow(count_batch_tokens, CACHE_SCHEMA)
