"""Backfill the most recent requests in batches, from newest to oldest."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from casemart.errors import CasemartError
from casemart.functions.parsing import nan_to_null
from casemart.functions.times import day_of, timestamp_literal
from casemart.operators.ranking import first_per_key, number_rows
from casemart.plans.raw import PAGE_SIZE, Scope, raw_order
from casemart.schemas import RAW, Table
from casemart.sources.layer import Layer
from casemart.sources.scratch import materialize, materialize_with_metric, scratch_scope

PAGES_PER_BATCH = 25
BATCHES_PER_RUN = 12

BACKFILL_BATCHES = Table(
    "backfill_batches", f"position bigint, batch_no int, page_offset int, {RAW.ddl}"
)

_CURSOR_COLUMNS = ["created_date", "unique_key"]


@dataclass(frozen=True)
class Cursor:
    """A batch's last entry. The key breaks timestamp ties so no boundary rows are skipped."""

    batch_no: int
    position: int
    created_date: str
    unique_key: int

    def is_ahead(self) -> Column:
        """Return a predicate for rows that follow this cursor in newest-first order."""
        created = col("created_date")
        cursor_ts = timestamp_literal(self.created_date)
        return (created < cursor_ts) | (
            (created == cursor_ts) & (col("unique_key") < self.unique_key)
        )


def backfill(
    raw: DataFrame,
    folder: str,
    scope: Scope = Scope(),
    page_size: int = PAGE_SIZE,
    pages_per_batch: int = PAGES_PER_BATCH,
    batches: int = BATCHES_PER_RUN,
) -> DataFrame:
    """Copy the latest in-scope entries to the layer in `folder` and return the stored table.

    Entries are raw rows deduplicated by creation time and key, keeping the first row. Each batch is
    committed together with its cursor. Later calls resume from the last cursor without rewriting
    completed batches.
    """
    layer = Layer(raw.sparkSession, folder, [BACKFILL_BATCHES])
    batch_size = page_size * pages_per_batch
    layout = {
        **asdict(scope),
        "page_size": page_size,
        "pages_per_batch": pages_per_batch,
    }
    with layer.load() as load:
        if load.notes.setdefault("layout", layout) != layout:
            raise CasemartError(
                f"{folder} holds a backfill with {load.notes['layout']}"
            )
    saved_cursors = load.notes.get("cursors", [])

    source = raw.filter(scope.condition())
    loaded_count = 0
    if saved_cursors:
        last_cursor = Cursor(**saved_cursors[-1])
        source = source.filter(last_cursor.is_ahead())
        loaded_count = last_cursor.position
    target_count = batch_size * batches
    if loaded_count >= target_count:
        return layer.read()[BACKFILL_BATCHES]

    with scratch_scope(layer.spark):
        recent = _read_recent_entries(source, target_count - loaded_count)
        entries = materialize(
            number_rows(
                recent,
                [f"{name} DESC" for name in _CURSOR_COLUMNS],
                "position",
                loaded_count + 1,
            )
            .filter(f"position <= {target_count}")
            .selectExpr(
                "*",
                f"int((position - 1) DIV {batch_size} + 1) AS batch_no",
                f"int((position - 1) % {batch_size} DIV {page_size} * {page_size}) AS page_offset",
            )
        )
        for cursor in _collect_cursors(entries):
            with layer.load() as load:
                load.append(
                    BACKFILL_BATCHES, entries.filter(f"batch_no = {cursor.batch_no}")
                )
                load.notes["cursors"] = [*load.notes.get("cursors", []), asdict(cursor)]
    return layer.read()[BACKFILL_BATCHES]


def _read_recent_entries(source: DataFrame, min_entries: int) -> DataFrame:
    """Return at least `min_entries` entries from the latest days, or all if there are fewer.

    Daily row counts determine the lookback window, which avoids shuffling older data. Duplicates
    inflate those counts, so the window is widened if too few entries remain after deduplication.
    """
    daily_counts = sorted(
        source.groupBy(day_of("created_date")).count().collect(), reverse=True
    )
    running_totals = list(accumulate(count for _, count in daily_counts))
    target_rows = min_entries * 1.25
    while True:
        cutoff_idx = next(
            (i for i, total in enumerate(running_totals[:-1]) if total >= target_rows),
            None,
        )
        recent = source
        if cutoff_idx is not None:
            recent = source.filter(
                col("created_date")
                >= timestamp_literal(str(daily_counts[cutoff_idx][0]))
            )
        deduplicated = first_per_key(nan_to_null(recent), _CURSOR_COLUMNS, raw_order())
        entries, entry_count = materialize_with_metric(deduplicated, F.count("*"))
        if entry_count >= min_entries or cutoff_idx is None:
            return entries
        target_rows = running_totals[cutoff_idx] * 2


def _collect_cursors(entries: DataFrame) -> list[Cursor]:
    last_entries = entries.groupBy("batch_no").agg(
        expr("max(position)"),
        expr("string(max_by(created_date, position))"),
        expr("max_by(unique_key, position)"),
    )
    return [Cursor(*row) for row in sorted(last_entries.collect())]
