"""Token counting and truncation for language model input."""

import base64
import os
from functools import cache
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from newsloom.functions.columns import ColumnOrName

if TYPE_CHECKING:
    from tiktoken import Encoding

#: Maximum number of article tokens sent to a model.
TOKEN_LIMIT = 5000

#: Pre-tokenization regex for the 50,000-token byte-level BPE vocabulary.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def load_vocabulary(rank_file: str, pattern: str) -> "Encoding":
    """Load a BPE vocabulary from a file of ``<base64 token> <rank>`` lines, using ``pattern`` to pre-tokenize."""
    from tiktoken import Encoding

    with open(rank_file, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return Encoding(
        rank_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> "Encoding":
    """Load the 50,000-token byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "Set TOKENIZER_DIR, or pass a vocabulary made by load_vocabulary()."
        )
    return load_vocabulary(
        os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), BYTE_LEVEL_PATTERN
    )


def named_vocabulary(name: str | None) -> "Encoding":
    """Return the named ``tiktoken`` encoding, or the default vocabulary if no name is given."""
    from tiktoken import get_encoding

    return get_encoding(name) if name else load_default_vocabulary()


def count_and_truncate(
    spark: SparkSession, text: ColumnOrName, vocabulary: "Encoding", max_tokens: int
) -> Column:
    """Return ``(tokens, cut)``: the total token count and the text truncated to ``max_tokens`` (null if it fits)."""
    # The vocabulary size is fixed by the model. Broadcast it so it is built once per worker instead of once per task.
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def tokenize(texts: pa.Array) -> pa.Array:
        encoding = broadcast_vocabulary.value
        encoded = (encoding.encode_ordinary(value or "") for value in texts.to_pylist())
        rows = [
            (
                len(ids),
                encoding.decode(ids[:max_tokens]) if len(ids) > max_tokens else None,
            )
            for ids in encoded
        ]
        return pa.array(rows, pa.struct([("tokens", pa.int64()), ("cut", pa.string())]))

    return arrow_udf(tokenize, "struct<tokens: bigint, cut: string>")(text)
