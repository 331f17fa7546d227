"""Compute token counts and token IDs for full documents without a shuffle."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.llm.bpe import BytePairEncoder
from loanatlas.llm.frames import valid_text
from loanatlas.llm.ragged import (
    texts_to_buffers,
    expand_ranges,
    map_slices,
    lengths_to_offsets,
    buffers_to_texts,
)

ID_BYTES = 4


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, matching the `tokenizers` library's count with no special tokens added.

    A special token that appears in the text counts as one token. Every row is preserved and tokenized
    independently, without truncation. Null text has zero tokens, and empty input returns no rows.
    Only the driver needs access to `tokenizer_file`.
    """
    encoder = _load_encoder(tokenizer_file)
    count_udf = F.arrow_udf(
        lambda texts: map_slices(lambda batch: pa.array(encoder.count(batch)), texts),
        "long",
    )
    return documents.withColumn("n_tokens", count_udf(valid_text()))


def token_ids(tokenizer_file: str, end_id: int) -> Column:
    """Return the token IDs of `text` followed by `end_id`, packed as little-endian uint32."""
    encode = partial(_encode_with_eos, _load_encoder(tokenizer_file), end_id)
    return F.arrow_udf(lambda texts: map_slices(encode, texts), "binary")(valid_text())


def token_chunks(tokenizer_file: str, end_id: int, chunk_size: int) -> Column:
    """Return `token_ids` as an array of chunks of `chunk_size` IDs. Only the first may be shorter."""
    encode = partial(_encode_with_eos, _load_encoder(tokenizer_file), end_id)
    chunk_udf = F.arrow_udf(
        lambda texts: map_slices(
            lambda batch: _split_into_chunks(encode(batch), chunk_size), texts
        ),
        "array<struct<piece: int, start: long, length: long, ids: binary>>",
    )
    return chunk_udf(valid_text())


def _split_into_chunks(ids: pa.Array, chunk_size: int) -> pa.Array:
    """Split token IDs into chunks by computing new offsets, without copying the ID buffer."""
    data, bounds = texts_to_buffers(ids)
    token_counts = np.diff(bounds) // ID_BYTES
    chunk_counts = -(-token_counts // chunk_size)
    row_idx, chunk_idx = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = (token_counts[row_idx] - 1) % chunk_size + 1 + chunk_idx * chunk_size
    length = end.clip(max=chunk_size)
    content = buffers_to_texts(data, lengths_to_offsets(length) * ID_BYTES).cast(
        pa.binary()
    )
    fields = {
        "piece": chunk_idx.astype(np.int32),
        "start": end - length,
        "length": length,
    }
    chunks = pa.StructArray.from_arrays([*fields.values(), content], [*fields, "ids"])
    return pa.ListArray.from_arrays(lengths_to_offsets(chunk_counts), chunks)


def _load_encoder(tokenizer_file: str) -> BytePairEncoder:
    return BytePairEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def _encode_with_eos(
    encoder: BytePairEncoder, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    bounds = (offsets + np.arange(len(offsets))) * ID_BYTES
    return buffers_to_texts(ids_with_eos.view(np.uint8), bounds).cast(pa.binary())
