"""Columns computed from whole texts in Arrow batches, beside whatever columns a table has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tessera.llm.words import BLOCK_BYTES, blocks


def with_text_columns(docs: DataFrame, text: str, added: str, start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the columns of the schema ``added``; columns that it has under these names are replaced.

    Every task calls ``start`` once.  The function that it returns gets the texts in
    blocks of about ``block_bytes``, null texts as empty ones, and gives one array per
    added column.
    """
    new = StructType.fromDDL(added)
    taken = {c.lower() for c in new.names}
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    kept = [i for i, c in enumerate(docs.columns) if c.lower() not in taken]
    sent = plain.select(*(f"c{i}" for i in kept))
    names, body = sent.columns, f"c{docs.columns.index(text)}"
    schema = StructType(sent.schema.fields + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = start()
        for whole in batches:
            for batch in blocks(whole, body, block_bytes):
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns(batch.column(body).fill_null(""))], [*names, *new.names])

    return sent.mapInArrow(run, schema).toDF(*(docs.columns[i] for i in kept), *new.names)
