"""Exact token counts for texts of any length."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gablemark.llm.batches import Columns, map_texts
from gablemark.llm.splicing import ChunkingSettings
from gablemark.llm.tokenizing import load_encoder


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunking: ChunkingSettings = ChunkingSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row.

    ``tokenizer_path`` points to a vocabulary file on the executors. Tokenizing takes about 100
    bytes of memory per character, so long texts are encoded in overlapping chunks, which
    ``splicing`` joins where they provably agree. The counts match encoding each text in one pass,
    and exclude BOS and EOS tokens.

    Null and empty texts have zero bytes and tokens. Each row is counted independently, even if its
    id is null or duplicated. Empty input produces empty output.
    """

    def count_batch(texts: pa.Array) -> Columns:
        return pc.binary_length(texts), load_encoder(tokenizer_path).counts(
            texts, chunking
        )

    return map_texts(docs, count_batch, "n_bytes bigint, n_tokens bigint")
