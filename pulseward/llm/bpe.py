"""Byte-level BPE encoding and decoding of documents, each in one pass without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm import arrays
from pulseward.llm.bpe_vocabulary import Vocabulary
from pulseward.llm.columns import select_texts
from pulseward.llm.pretokens import PreTokenizer
from pulseward.llm.staging import limit_arrow_batch_size

# Each distinct word of a block is encoded once, so larger blocks trade memory for time.
_BLOCK_BYTES = 4 << 20
_WORD_BYTES_PER_SLICE = 1 << 17

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded string"

Batches = Iterator[pa.RecordBatch]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into ``doc_id, token_ids``, matching ``tokenizers`` without adding special tokens.

    Special tokens in the text map to their ids. Null and empty texts produce an empty list. Rows are
    encoded independently: duplicate rows and null ids pass through, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return select_texts(docs).mapInArrow(
        lambda batches: _encode_batches(batches, vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row, including special tokens, and return ``doc_id, token_ids, decoded``.

    Null and unknown token ids are skipped, and a null list is treated as empty. Invalid UTF-8, such as
    a truncated multi-byte character, is replaced with U+FFFD.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    rows = encoded.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return rows.mapInArrow(
        lambda batches: _decode_batches(batches, vocabulary), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one Python worker per task; chaining `encode` and `decode` would use two."""
    limit_arrow_batch_size(docs.sparkSession)
    return select_texts(docs).mapInArrow(
        lambda batches: _decode_batches(
            _encode_batches(batches, vocabulary), vocabulary
        ),
        _DECODED_SCHEMA,
    )


def _encode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    pre_tokenizer = PreTokenizer(list(vocabulary.specials))
    for block in arrays.iter_text_blocks(batches, _BLOCK_BYTES):
        words, words_per_text = pre_tokenizer.cut(block["text"])
        words = words.dictionary_encode()
        tokens = _encode_words(words.dictionary, vocabulary).take(words.indices)
        token_ids = pa.ListArray.from_arrays(
            tokens.offsets.take(arrays.offsets(words_per_text)), tokens.values
        )
        yield pa.record_batch({"doc_id": block["doc_id"], "token_ids": token_ids})


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, bounds = arrays.flatten_string_array(words)
    lengths = np.diff(bounds)
    tokens = np.empty(len(data), np.int32)
    for word_slice in arrays.slice_by_budget(lengths, _WORD_BYTES_PER_SLICE):
        byte_slice = slice(bounds[word_slice.start], bounds[word_slice.stop])
        tokens[byte_slice] = vocabulary.encode(data[byte_slice], lengths[word_slice])
    special_indices = pc.index_in(
        pa.array(list(vocabulary.specials), words.type), words
    )
    for word_index, token_id in zip(
        special_indices.to_pylist(), vocabulary.specials.values(), strict=True
    ):
        if word_index is not None:
            tokens[bounds[word_index] : bounds[word_index + 1]] = -1
            tokens[bounds[word_index]] = token_id
    starts = np.flatnonzero(tokens >= 0)
    return arrays.to_list_array(
        tokens[starts], np.diff(np.searchsorted(starts, bounds))
    )


def _decode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
        for row_slice in arrays.slice_by_budget(lengths, _BLOCK_BYTES // 16):
            token_ids = batch[row_slice]["token_ids"].flatten().fill_null(-1).to_numpy()
            valid_ids = pa.array(
                token_ids, mask=(token_ids < 0) | (token_ids >= vocabulary.size)
            )
            data, bounds = arrays.flatten_string_array(
                vocabulary.spellings.take(valid_ids)
            )
            byte_strings = arrays.to_binary_array(
                data, bounds[arrays.offsets(lengths[row_slice])]
            ).to_pylist()
            decoded = pa.array(
                [text.decode(errors="replace") for text in byte_strings], pa.string()
            )
            yield batch[row_slice].append_column("decoded", decoded)
