"""Tokenize text with a byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, column

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for the default vocabulary, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer overflows on a run of a million similar characters, so text is encoded in chunks.
# Chunks end on a word boundary, which leaves token ids unchanged, unless the chunk contains none.
TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,50000}(?:\Z|(?<=\S)(?= \S))|.{1,50000}")


@dataclass(frozen=True)
class Tokenizer:
    """BPE merge ``ranks`` and their pre-tokenization ``pattern``. The next unused id is EOS."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | os.PathLike | None = None, pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Load a ``.tiktoken`` file, by default from the ``TOKENIZER_DIR`` directory.

        The file is read on the driver, and the vocabulary is shipped to executors with the job.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
        lines = map(bytes.split, path.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encoder(self) -> Callable[[str | None], list[int]]:
        """Return a function that encodes text as token ids plus EOS. Null and '' encode to []."""
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def encode(text: str | None) -> list[int]:
            ids = chain.from_iterable(
                map(encoding.encode_ordinary, TEXT_CHUNK_PATTERN.findall(text or ""))
            )
            return [*ids, encoding.n_vocab] if text else []

        return encode


def token_count(text: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Return the number of tokens in the full text."""

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.encoder()
        for texts in batches:
            yield pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

    return count_tokens(column(text))


def token_ids(text: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Return the token ids of the full text."""

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.encoder()
        for texts in batches:
            ids = [np.int32(encode(text.as_py())) for text in texts]
            yield pa.array(ids, pa.list_(pa.int32()))

    return tokenize(column(text))
