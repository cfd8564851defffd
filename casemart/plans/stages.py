"""Orchestrate pipeline stages and layer refreshes within a workspace folder."""

from __future__ import annotations

import hashlib
import logging
from collections import ChainMap
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from casemart.functions.outcomes import Classifier
from casemart.operators.folding import Folding
from casemart.plans.clean import Cleaner, clean_store
from casemart.plans.extract import extract_csv_folder, extract_pages
from casemart.plans.normalize import add_requests, clear_store, load_store, store_layer
from casemart.plans.raw import Scope
from casemart.plans.reports import ALL_REPORTS, run_reports
from casemart.plans.star import add_facts, load_star, star_layer
from casemart.schemas import CLEANED, STAR_TABLES, STORE_TABLES, Tables
from casemart.sources.csv_files import read_export
from casemart.sources.files import Journal
from casemart.sources.layer import Layer

log = logging.getLogger(__name__)

STAGES = ("extract", "normalize", "clean", "star", "report")


@dataclass(frozen=True)
class Settings:
    """Configuration that affects pipeline output. `compat` reproduces legacy results throughout."""

    scope: Scope = Scope()
    fold_threshold: int = Folding.threshold
    classifier: Classifier = Classifier()
    compat: bool = False

    @property
    def folding(self) -> Folding:
        return Folding(self.fold_threshold, self.compat)


class Workspace:
    """Output locations for each pipeline stage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.raw_extract = f"{folder}/raw"
        self.store = store_layer(spark, f"{folder}/store")
        self.cleaned_extract = f"{folder}/cleaned/csv"
        self.cleaned = Layer(spark, f"{folder}/cleaned/table", [CLEANED])
        self.star = star_layer(spark, f"{folder}/star")
        self.reports = Layer(spark, f"{folder}/reports", [ALL_REPORTS])
        self.progress = Journal(spark, f"{folder}/_progress")


def run_stages(
    workspace: Workspace,
    pages_path: str,
    settings: Settings = Settings(),
    only: str | None = None,
) -> list[str]:
    """Run all five stages from landed pages to reports, or just the stage named by `only`.

    Each stage reads the previous stage's output and overwrites its own. An interrupted run
    resumes at its first incomplete stage if `pages_path` and `settings` are unchanged.
    Returns the names of the stages that ran.
    """
    run_hash = hashlib.sha256(repr((pages_path, settings)).encode()).hexdigest()
    version, checkpoint = workspace.progress.latest()
    completed = checkpoint["finished"] if checkpoint.get("run") == run_hash else []
    resume_index = next(
        (i for i, stage in enumerate(STAGES) if stage not in completed), 0
    )

    stages = [only] if only else list(STAGES[resume_index:])
    for stage in stages:
        completed = [
            name for name in STAGES[: STAGES.index(stage)] if name in completed
        ]
        workspace.progress.record(version + 1, {"run": run_hash, "finished": completed})
        log.info("%s: %s", stage, _run_stage(stage, workspace, pages_path, settings))
        completed.append(stage)
        workspace.progress.record(version + 2, {"run": run_hash, "finished": completed})
        version += 2
    return stages


def refresh_layers(
    workspace: Workspace,
    raw_df: DataFrame | None,
    settings: Settings = Settings(),
    clear: bool = True,
) -> DataFrame:
    """Truncate the layers, load the in-scope rows of `raw_df`, or both.

    If `clear` is false, rows are appended to the store. The cleaned table and star schema are
    always rebuilt because rare-category grouping depends on all requests. Nothing is committed
    until all three layers are written. Returns each table's `rows_before` and `rows_after`.
    """
    with (
        workspace.star.load() as star,
        workspace.cleaned.load() as cleaned,
        workspace.store.load() as store,
    ):
        for load in (store, cleaned, star):
            load.verified()
        cleaned.clear(*cleaned)
        star.clear(*star)
        if clear:
            clear_store(store)
        if raw_df is not None:
            add_requests(
                store, raw_df.filter(settings.scope.condition()), settings.compat
            )
        cleaned.append(
            CLEANED, Cleaner(store, settings.folding, settings.classifier).requests()
        )
        add_facts(star, cleaned[CLEANED], compat=settings.compat)

    before = ChainMap(store.start, cleaned.start, star.start)
    return _compare_row_counts(workspace.spark, before, ChainMap(store, cleaned, star))


def _compare_row_counts(
    spark: SparkSession, before: Tables, after: Tables
) -> DataFrame:
    tables = (*STORE_TABLES, CLEANED, *STAR_TABLES)
    table_name_col = explode(lit([table.name for table in tables])).alias("table_name")
    counts_df = spark.range(1).select(
        table_name_col, lit(0).alias("old"), lit(0).alias("new")
    )
    for table in tables:
        counts_df = counts_df.union(
            before[table].selectExpr(f"'{table.name}'", "1", "0")
        )
        counts_df = counts_df.union(
            after[table].selectExpr(f"'{table.name}'", "0", "1")
        )
    return counts_df.groupBy("table_name").agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after")
    )


def _run_stage(
    stage: str, workspace: Workspace, pages_path: str, settings: Settings
) -> object:
    spark, compat = workspace.spark, settings.compat
    store_path = workspace.store.folder
    cleaned_path = workspace.cleaned_extract
    star_path = workspace.star.folder
    if stage == "extract":
        return extract_pages(spark, pages_path, workspace.raw_extract, settings.scope)
    if stage == "normalize":
        extract_path = extract_csv_folder(workspace.raw_extract)
        return load_store(spark, extract_path, store_path, replace=True, compat=compat)
    if stage == "clean":
        return clean_store(
            spark, store_path, cleaned_path, settings.folding, settings.classifier
        )
    if stage == "star":
        cleaned_df = read_export(spark, cleaned_path, CLEANED)
        return load_star(spark, cleaned_df, star_path, replace=True, compat=compat)
    with workspace.reports.load() as load:
        load.clear(ALL_REPORTS)
        return {
            ALL_REPORTS.name: load.append(ALL_REPORTS, run_reports(spark, star_path))
        }
