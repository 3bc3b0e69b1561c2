"""Choosing documents by id without moving their texts, as long as the ids are few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many ids of 8 bytes are sent to every task at most; beyond that, rows are shuffled by id.
SENT_IDS = 2_000_000


def sent(ids: DataFrame) -> DataFrame | None:
    """``ids`` marked for broadcast if they are few enough. They are counted, so they should be checkpointed."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else None


def with_ids(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``ids(id)``."""
    return rows.join(sent(ids) or ids, rows[key] == ids["id"], "left_semi")
