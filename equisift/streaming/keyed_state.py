"""Arbitrary stateful aggregation by key, for tables that built-in aggregates cannot maintain."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# Arrow batches a task pre-aggregates at a time: 500,000 rows at Spark's default batch size.
BATCHES_PER_SUMMARY = 50


class StateAggregator(Protocol):
    """Aggregates a key's rows into a binary summary. Merges must be commutative and associative."""

    report_schema: str

    def summarise(self, table: pa.Table) -> dict[object, bytes]:
        """Return a partial summary for each key in `table`."""

    def merge(self, summaries: Sequence[bytes]) -> bytes:
        """Merge partial summaries of the same key into one."""

    def report(self, summary: bytes) -> tuple:
        """Convert a summary to output values matching `report_schema`."""


def aggregate_by_key(
    stream: DataFrame, key: str, aggregator: StateAggregator
) -> DataFrame:
    """Aggregate a stream by `key`, emitting the key and its report whenever its state changes.

    Rows are pre-aggregated before the shuffle, so the task for a hot key receives a few partial
    summaries instead of raw rows and merges them incrementally. State is read only for keys in the
    current micro-batch.
    """
    key_ddl = f"{key} {stream.schema[key].dataType.simpleString()}"
    output_schema = StructType.fromDDL(f"{key_ddl}, {aggregator.report_schema}")

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty = filter(len, batches)
        while chunk := list(islice(non_empty, BATCHES_PER_SUMMARY)):
            summaries = aggregator.summarise(pa.Table.from_batches(chunk))
            keys = pa.array(list(summaries), chunk[0].schema.field(key).type)
            yield pa.record_batch({key: keys, "summary": list(summaries.values())})

    def update_state(
        group_key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = merged = [bytes(state.get[0])] if state.exists else []
        for pdf in pdfs:
            merged = [aggregator.merge([*merged, *pdf["summary"]])]
        if merged != previous:
            state.update(tuple(merged))
            # Object dtype keeps large integers exact when Spark pads the DataFrame with nulls.
            row = (*group_key, *aggregator.report(*merged))
            yield pd.DataFrame([row], columns=output_schema.names, dtype=object)

    summaries_df = stream.mapInArrow(pre_aggregate, f"{key_ddl}, summary binary")
    return summaries_df.groupBy(key).applyInPandasWithState(
        update_state,
        outputStructType=output_schema,
        stateStructType="summary binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
