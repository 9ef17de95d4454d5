"""Incremental jobs that update part of a stored table and leave the other rows unchanged.

If the table does not exist in the target, it is initialized from the source's copy. Each job is
idempotent: rerunning it with the same input leaves the table unchanged.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from topcut.ingest.catalog import CATALOG_FINDINGS, extract_catalog
from topcut.ingest.changes import (
    ChangeSet,
    build_results_changes,
    build_tournament_changes,
)
from topcut.ingest.cleaning import clean_appearances, latest_standings
from topcut.ingest.rejects import STANDINGS_REJECTS, TOURNAMENT_REJECTS
from topcut.operators.joins import broadcast_if_small
from topcut.operators.keys import find_key_overlap, find_shared_keys, with_match_flag
from topcut.session import run_concurrently
from topcut.sources.inputs import read_table, read_tables
from topcut.sources.scratch import materialize
from topcut.sources.warehouse import StagedTable, Warehouse
from topcut.tables import (
    APPEARANCES,
    CATALOG_PAGES,
    RULESET_ERAS,
    SCRAPED_STANDINGS,
    SCRAPED_TOURNAMENTS,
    SPECIES,
    TEAM_KEY,
    TOURNAMENTS,
    Table,
)


def upsert_tournaments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert newly scraped and corrected tournaments into the stored table.

    A tournament whose latest ruleset is blank is deleted, as in a full rebuild; one whose latest
    record is rejected is left unchanged. Returns the table with each row's `merge_action`.
    """
    warehouse = Warehouse(spark, target)
    existing = _read_stored_table(warehouse, source, TOURNAMENTS)
    change = build_tournament_changes(
        *read_tables(spark, source, SCRAPED_TOURNAMENTS, RULESET_ERAS)
    )
    _publish_change(warehouse, TOURNAMENTS, TOURNAMENT_REJECTS, change)
    return (
        warehouse.read(TOURNAMENTS)
        .join(
            _pack_rows_as_struct(existing, TOURNAMENTS, "original"), "event_id", "left"
        )
        .select(*TOURNAMENTS.columns, _merge_action(TOURNAMENTS).alias("merge_action"))
    )


def replace_event_results(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace all stored results of each scraped tournament with its latest standings.

    Returns the table with each row's `origin`: "scraped" or "stored".
    """
    warehouse = Warehouse(spark, target)
    _read_stored_table(warehouse, source, APPEARANCES)
    change = build_results_changes(read_table(spark, source, SCRAPED_STANDINGS))
    _publish_change(warehouse, APPEARANCES, STANDINGS_REJECTS, change)
    return (
        warehouse.read(APPEARANCES)
        .join(change.replaced.withColumn("origin", lit("scraped")), "event_id", "left")
        .fillna({"origin": "stored"})
    )


def append_appearances(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append scraped appearances with new keys, without modifying existing rows or files.

    Returns row counts per tournament: before the append, added, skipped and after the append.
    """
    warehouse = Warehouse(spark, target)
    existing = _read_stored_table(warehouse, source, APPEARANCES)
    existing_paths = set(warehouse.paths[APPEARANCES.name])
    scraped = clean_appearances(
        latest_standings(read_table(spark, source, SCRAPED_STANDINGS))
    )
    incoming = materialize(scraped.rows)
    incoming_counts = materialize(_count_rows_per_event(incoming, "n_offered"))
    pruned = warehouse.read(APPEARANCES, near=incoming_counts)
    overlap = find_key_overlap(pruned, incoming_counts, APPEARANCES.key)
    skipped = materialize(
        find_shared_keys(pruned, incoming, APPEARANCES.key, TEAM_KEY, overlap)
    )
    skipped_counts = materialize(_count_rows_per_event(skipped, "n_skipped"))
    conflict_events = broadcast_if_small(skipped_counts.select("event_id"))
    candidates, conflict_free = (
        incoming.join(conflict_events, "event_id", how) for how in ("semi", "anti")
    )
    unmatched = with_match_flag(candidates, skipped, APPEARANCES.key, TEAM_KEY).filter(
        ~col("has_match")
    )
    new_rows = conflict_free.unionByName(materialize(unmatched.drop("has_match")))
    staging_tasks = [
        lambda: warehouse.draft_append(APPEARANCES, new_rows, overlap),
        lambda: warehouse.draft(STANDINGS_REJECTS, scraped.rejects),
    ]
    warehouse.publish(*run_concurrently(spark, staging_tasks))

    # The table now consists of the existing paths plus the new ones; read each back only once.
    new_paths = [
        path for path in warehouse.paths[APPEARANCES.name] if path not in existing_paths
    ]
    written = warehouse.read_draft(StagedTable(APPEARANCES, new_paths))
    count_inputs = {"n_before": existing, "n_written": written}
    indicators = [
        df.select("event_id", lit(1).alias(name)) for name, df in count_inputs.items()
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return (
        reduce(union_by_name, [*indicators, incoming_counts, skipped_counts])
        .groupBy("event_id")
        .agg(
            _sum_or_zero("n_before").alias("n_before"),
            (_sum_or_zero("n_offered") - _sum_or_zero("n_skipped")).alias("n_added"),
            _sum_or_zero("n_skipped").alias("n_skipped"),
            (_sum_or_zero("n_before") + _sum_or_zero("n_written")).alias("n_after"),
        )
    )


def merge_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge a new version of the catalog pages into the species table and report the changes.

    Entries no longer extracted from the pages are retained and marked "missing", because one
    malformed row causes the rest of its HTML table to be skipped.
    """
    warehouse = Warehouse(spark, target)
    existing = _read_stored_table(warehouse, source, SPECIES)
    incoming, findings = extract_catalog(read_table(spark, source, CATALOG_PAGES))
    listed_ids = incoming.select("species_id")
    _publish_change(
        warehouse, SPECIES, CATALOG_FINDINGS, ChangeSet(listed_ids, incoming, findings)
    )
    action = when(col("is_listed"), _merge_action(SPECIES)).otherwise("missing")
    return (
        warehouse.read(SPECIES)
        .join(_pack_rows_as_struct(existing, SPECIES, "original"), "species_id", "left")
        .join(listed_ids.withColumn("is_listed", lit(True)), "species_id", "left")
        .select(*SPECIES.columns, action.alias("merge_action"))
    )


def _read_stored_table(warehouse: Warehouse, source: str, table: Table) -> DataFrame:
    if not warehouse.holds(table):
        warehouse.replace(table, read_table(warehouse.spark, source, table))
    return warehouse.read(table)


def _publish_change(
    warehouse: Warehouse, table: Table, quarantine: Table, change: ChangeSet
) -> None:
    staging_tasks = [
        lambda: warehouse.draft_merge(table, change.rows, change.replaced),
        lambda: warehouse.draft(quarantine, change.rejects),
    ]
    warehouse.publish(*run_concurrently(warehouse.spark, staging_tasks))


def _count_rows_per_event(df: DataFrame, output_column: str) -> DataFrame:
    return df.groupBy("event_id").agg(count("*").alias(output_column))


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _pack_rows_as_struct(df: DataFrame, table: Table, output_column: str) -> DataFrame:
    return df.select(*table.key, struct(*table.columns).alias(output_column))


def _merge_action(table: Table) -> Column:
    """Derive the merge action by comparing a row with `original`. Struct fields match null-safely."""
    return (
        when(col("original").isNull(), "inserted")
        .when(col("original") == struct(*table.columns), "unchanged")
        .otherwise("updated")
    )
