"""Incremental ranking updates from changed tournaments, without a full recompute.

The ranking depends only on counts per result class, and counts can be retracted. An update
subtracts the changed tournaments' previous counts and adds their current ones, so eras and
species can also drop out.
"""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when, zeroifnull

from topcut.functions.scoring import (
    STANDARD_SCORING,
    Scoring,
    made_top_cut,
    classify_placement,
)
from topcut.ingest.changes import (
    ChangeSet,
    build_results_changes,
    build_tournament_changes,
)
from topcut.ingest.rejects import STANDINGS_REJECTS, TOURNAMENT_REJECTS
from topcut.ranking.greatness import (
    RESULT_CLASS,
    sum_counts,
    count_scoring_results,
    rank_from_counts,
    with_species_rank,
)
from topcut.results import select_event_details
from topcut.session import run_concurrently
from topcut.sources.inputs import input_generation, read_table, read_tables
from topcut.sources.scratch import materialize
from topcut.sources.warehouse import StagedTable, Warehouse
from topcut.tables import (
    APPEARANCES,
    EVENT_BUCKET,
    RANKING,
    RANKING_INPUTS,
    RULESET_ERAS,
    SCRAPED_STANDINGS,
    SCRAPED_TOURNAMENTS,
    SPECIES,
    TOURNAMENTS,
    Table,
)

# State tables: the total counts and each tournament's contribution. Storing them apart from the main
# tables lets an update retract exactly what was added, even if other jobs merged data in between.
SCORING_COUNTS = Table(
    "scoring_counts", dict.fromkeys(RESULT_CLASS, "string") | {"n": "bigint"}
)
EVENT_CLASSES = Table(
    "event_classes",
    {"event_id": "bigint", "era": "string", "tier": "string"},
    bucket=EVENT_BUCKET,
)
EVENT_COUNTS = Table(
    "event_counts",
    {
        "event_id": "bigint",
        "raw_name": "string",
        "placement_type": "string",
        "n": "bigint",
    },
    bucket=EVENT_BUCKET,
)


def classify_events(tournaments: DataFrame) -> DataFrame:
    """Return each tournament's era and tier, its only attributes that affect scoring."""
    return select_event_details(tournaments, "era", "tier")


def count_by_event(appearances: DataFrame) -> DataFrame:
    """Count top-eight appearances per tournament, raw name and placement type as column `n`."""
    placement_type = classify_placement(col("placement")).alias("placement_type")
    groups = appearances.filter(made_top_cut()).groupBy(
        "event_id", "raw_name", placement_type
    )
    return groups.agg(count("*").alias("n"))


def apply_count_changes(
    counts: DataFrame,
    event_classes: DataFrame,
    event_counts: DataFrame,
    class_changes: ChangeSet,
    count_changes: ChangeSet,
) -> DataFrame:
    """Apply both change sets to the scoring counts, retracting the superseded contributions."""
    changed_ids = class_changes.replaced.union(count_changes.replaced)
    old_classes = event_classes.join(changed_ids, "event_id", "left_semi")
    old_counts = event_counts.join(changed_ids, "event_id", "left_semi")
    retractions = old_counts.join(old_classes, "event_id", "left").withColumn(
        "n", -col("n")
    )
    additions = count_changes.apply_to(old_counts).join(
        class_changes.apply_to(old_classes), "event_id", "left"
    )
    return sum_counts(counts, retractions.drop("event_id"), additions.drop("event_id"))


def incremental_ranking(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    scoring: Scoring = STANDARD_SCORING,
) -> DataFrame:
    """Incrementally update the stored ranking from newly scraped and corrected tournaments.

    The target is first bootstrapped from the source's stored tables if it is new or those tables
    have since been replaced. An update reads and rewrites only the buckets of changed tournaments
    and quarantines invalid records. Updates are idempotent.
    """
    warehouse = Warehouse(spark, target)
    species = read_table(spark, source, SPECIES)

    def stage_counts_and_ranking(counts: DataFrame) -> list[StagedTable]:
        staged_counts = warehouse.draft(SCORING_COUNTS, counts)
        ranking = rank_from_counts(
            warehouse.read_draft(staged_counts), species, scoring
        )
        return [staged_counts, warehouse.draft(RANKING, ranking)]

    def stage_and_publish(
        *staging_tasks: Callable[[], list[StagedTable]], **metadata: str
    ) -> None:
        warehouse.publish(*chain(*run_concurrently(spark, staging_tasks)), **metadata)

    def bootstrap_if_needed() -> None:
        generation = input_generation(spark, source, TOURNAMENTS, APPEARANCES)
        if warehouse.notes.get("counted_from") != generation:
            tournaments, appearances = read_tables(
                spark, source, TOURNAMENTS, APPEARANCES
            )
            stage_and_publish(
                lambda: stage_counts_and_ranking(
                    count_scoring_results(tournaments, appearances)
                ),
                lambda: [warehouse.draft(EVENT_CLASSES, classify_events(tournaments))],
                lambda: [warehouse.draft(EVENT_COUNTS, count_by_event(appearances))],
                counted_from=generation,
            )

    _, (class_changes, count_changes) = run_concurrently(
        spark, [bootstrap_if_needed, lambda: _scraped_changes(spark, source)]
    )

    def compute_updated_counts() -> DataFrame:
        changed_ids = class_changes.replaced.union(count_changes.replaced)
        state = (
            warehouse.read(table, near=changed_ids)
            for table in (EVENT_CLASSES, EVENT_COUNTS)
        )
        return apply_count_changes(
            warehouse.read(SCORING_COUNTS), *state, class_changes, count_changes
        )

    rejects = {
        TOURNAMENT_REJECTS: class_changes.rejects,
        STANDINGS_REJECTS: count_changes.rejects,
    }
    stage_and_publish(
        lambda: stage_counts_and_ranking(compute_updated_counts()),
        lambda: [
            warehouse.draft_merge(
                EVENT_CLASSES, class_changes.rows, class_changes.replaced
            )
        ],
        lambda: [
            warehouse.draft_merge(
                EVENT_COUNTS, count_changes.rows, count_changes.replaced
            )
        ],
        lambda: warehouse.draft_all(rejects),
    )
    return warehouse.read(RANKING)


def ranking_changes(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING
) -> DataFrame:
    """Preview which species rise, fall, enter or leave the ranking if scraped rows are accepted."""
    tournaments, appearances, species = read_tables(spark, source, *RANKING_INPUTS)
    old = materialize(count_scoring_results(tournaments, appearances))
    state = classify_events(tournaments), count_by_event(appearances)
    new = apply_count_changes(old, *state, *_scraped_changes(spark, source))
    return compare_rankings(
        *(rank_from_counts(counts, species, scoring) for counts in (old, new))
    )


def compare_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old and new score and rank, plus `movement`, of each species in either ranking."""

    def compute_ranks(ranking: DataFrame, prefix: str) -> DataFrame:
        return with_species_rank(ranking, "greatness_metric").select(
            "species_id",
            "species_name",
            col("greatness_metric").alias(f"{prefix}_metric"),
            col("score_rank").alias(f"{prefix}_rank"),
        )

    old = compute_ranks(old, "old")
    new = compute_ranks(new, "new")
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    metric_change = zeroifnull("new_metric") - zeroifnull("old_metric")
    return old.join(new, ["species_id", "species_name"], "full").select(
        "species_id",
        "species_name",
        "old_metric",
        "new_metric",
        metric_change.cast("decimal(20,2)").alias("metric_change"),
        old_rank,
        new_rank,
        movement.alias("movement"),
    )


def _scraped_changes(spark: SparkSession, source: str) -> list[ChangeSet]:
    """Build the change sets for event classes and event counts from the scraped tables."""
    details, eras, standings = read_tables(
        spark, source, SCRAPED_TOURNAMENTS, RULESET_ERAS, SCRAPED_STANDINGS
    )

    def build_class_changes() -> ChangeSet:
        change = build_tournament_changes(details, eras)
        return change._replace(rows=classify_events(change.rows))

    def build_count_changes() -> ChangeSet:
        change = build_results_changes(standings)
        return change._replace(rows=materialize(count_by_event(change.rows)))

    return run_concurrently(spark, [build_class_changes, build_count_changes])
