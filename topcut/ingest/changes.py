"""Per-tournament change sets for merging a batch of scraped rows into the stored tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from topcut.ingest.cleaning import (
    clean_appearances,
    clean_tournaments,
    is_unofficial,
    latest_details,
    latest_standings,
)
from topcut.sources.scratch import materialize


class ChangeSet(NamedTuple):
    """A change that deletes the ids in `replaced` and inserts `rows`, which may omit some ids."""

    replaced: DataFrame
    rows: DataFrame
    rejects: DataFrame

    def apply_to(self, existing: DataFrame) -> DataFrame:
        """Return the existing rows with this change set applied."""
        unchanged = existing.join(self.replaced, self.replaced.columns, "left_anti")
        return unchanged.unionByName(self.rows.select(existing.columns))


def build_tournament_changes(
    scraped_tournaments: DataFrame, ruleset_eras: DataFrame
) -> ChangeSet:
    """Build upserts for valid snapshots and deletes for blank rulesets. Rejects change nothing."""
    details = materialize(latest_details(scraped_tournaments))
    upserts, rejects = clean_tournaments(details, ruleset_eras)
    event_ids = upserts.select("event_id").union(
        details.filter(is_unofficial()).select("event_id")
    )
    return ChangeSet(materialize(event_ids), upserts, rejects)


def build_results_changes(scraped_standings: DataFrame) -> ChangeSet:
    """Build changes replacing each scraped event's results with its latest snapshot, even empty."""
    event_ids = materialize(scraped_standings.select("event_id").distinct())
    return ChangeSet(event_ids, *clean_appearances(latest_standings(scraped_standings)))
