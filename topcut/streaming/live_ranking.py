"""Streaming updates to the species ranking."""

from pyspark.sql import DataFrame, SparkSession

from topcut.functions.scoring import STANDARD_SCORING, Scoring, made_top_cut
from topcut.ranking.greatness import sum_counts, count_scoring_results, rank_from_counts
from topcut.ranking.incremental import SCORING_COUNTS
from topcut.sources.inputs import read_tables, stream_table
from topcut.sources.warehouse import StagedTable, Warehouse
from topcut.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from topcut.tables import APPEARANCES, RANKING, SPECIES, TOURNAMENTS

LIVE_COUNTS = SCORING_COUNTS.variant("live_scoring_counts")
LIVE_RANKING = RANKING.variant("live_ranking")


def stream_ranking(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    scoring: Scoring = STANDARD_SCORING,
) -> DataFrame:
    """Publish the all-time ranking after each micro-batch of appearances.

    Counts per result class are persisted between batches instead of scores, so when a name
    appears in a new era, the higher bonus also applies to all of its earlier results.
    """
    warehouse = Warehouse(spark, target)
    tournaments, species = read_tables(spark, source, TOURNAMENTS, SPECIES)

    def stage_batch(appearances: DataFrame) -> list[StagedTable]:
        batch_counts = count_scoring_results(tournaments, appearances)
        staged_counts = warehouse.draft(
            LIVE_COUNTS, sum_counts(warehouse.read(LIVE_COUNTS), batch_counts)
        )
        ranking = rank_from_counts(
            warehouse.read_draft(staged_counts), species, scoring
        )
        return [staged_counts, warehouse.draft(LIVE_RANKING, ranking)]

    appearances = stream_table(spark, source, APPEARANCES, pace.files_per_batch)
    scoring_rows = appearances.filter(made_top_cut()).select(
        "event_id", "placement", "raw_name"
    )
    run_stream("ranking", scoring_rows, warehouse, stage_batch, pace)
    return warehouse.read(LIVE_RANKING)
