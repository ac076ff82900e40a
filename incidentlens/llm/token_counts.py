"""Token counts of whole texts without materialising their ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.arrow_text import blocks, utf8
from incidentlens.llm.pretokens import piece_table
from incidentlens.session import ship_package


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per input row: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` under a ``tokenizers`` file.

    The pieces of a pre-token are counted once; a text's count is the sum
    over its pre-tokens of those counts. The pre-tokens of a text never leave
    the task that reads it, so nothing is shuffled and a hot key costs
    nothing. A null or empty text has no tokens; rows with equal or null keys
    each get their own row; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer)
        for block in blocks(batches, "text"):
            data, offsets = utf8(block.column("text"))
            starts, _, pieces = table.look_up(data, offsets)
            running = np.concatenate([[0], np.cumsum(pieces)])
            tokens = np.diff(running[np.searchsorted(starts, offsets)])
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(np.diff(offsets)), pa.array(tokens)], names=["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
