"""Transformations of stored results shared by rankings, reports and models.

A team is the set of appearances with the same tournament, placement and player. It comes from a
single row of a standings page, so it is the only group collected into an array. Tournaments,
players, names, lineups and eras can be arbitrarily skewed and are only ever aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from topcut.functions.dates import parse_date
from topcut.functions.scoring import classify_placement, classify_tier
from topcut.operators.joins import skew_aware_join, broadcast_if_small
from topcut.operators.keys import first_per_key
from topcut.operators.matching import affix_join
from topcut.operators.ordering import range_partition, with_position, with_sum_before
from topcut.sources.scratch import materialize
from topcut.tables import TEAM_KEY

# Number of members per team under the game's rules.
TEAM_SIZE = 6

MEMBERS_PER_BAND = 64


def select_event_details(tournaments: DataFrame, *columns: str) -> DataFrame:
    """Select `event_id` and `columns`, which may include the derived `tier` and `played_on`."""
    derived_cols = {
        "tier": classify_tier(col("event_name")),
        "played_on": parse_date(col("event_date")),
    }
    return tournaments.withColumns(derived_cols).select("event_id", *columns)


def dated_events(tournaments: DataFrame, *columns: str) -> DataFrame:
    """Return `event_id`, `played_on` and `columns` for tournaments with a parseable date."""
    return select_event_details(tournaments, "played_on", *columns).filter(
        col("played_on").isNotNull()
    )


def events_with_era(tournaments: DataFrame) -> DataFrame:
    """Return `event_id` and `era` for tournaments with a non-null era."""
    return tournaments.filter(col("era").isNotNull()).select("event_id", "era")


def classify_results(
    results: DataFrame, tournaments: DataFrame, *columns: str
) -> DataFrame:
    """Add `era`, `tier`, `placement_type` and the requested tournament columns to results.

    Results with no matching tournament are kept. Their tier is null rather than "other", so they
    earn points but no title.
    """
    event_details = select_event_details(tournaments, "era", "tier", *columns)
    return results.join(event_details, "event_id", "left").withColumn(
        "placement_type", classify_placement(col("placement"))
    )


def distinct_teams(appearances: DataFrame) -> DataFrame:
    """Return the distinct team keys."""
    return appearances.select(*TEAM_KEY).distinct()


def field_sizes(appearances: DataFrame) -> DataFrame:
    """Return the team count `n_field` for each tournament with results."""
    return (
        distinct_teams(appearances).groupBy("event_id").agg(count("*").alias("n_field"))
    )


def build_form_index(appearances: DataFrame) -> DataFrame:
    """Assign each distinct `raw_name` an integer `number` in code-point order."""
    names = materialize(appearances.select("raw_name").distinct())
    form_number = col("sort_position").cast("int").alias("number")
    return materialize(with_position(names, "raw_name").select("raw_name", form_number))


def with_encoded_forms(
    appearances: DataFrame, form_index: DataFrame | None = None
) -> DataFrame:
    """Dictionary-encode `raw_name` with its number from `build_form_index`, preserving nulls.

    Jobs that only compare members produce the same result while shuffling far less data.
    """
    form_index = build_form_index(appearances) if form_index is None else form_index
    indexed = appearances.join(broadcast_if_small(form_index), "raw_name", "left")
    return indexed.withColumn("raw_name", col("number")).select(*appearances.columns)


def build_lineups(appearances: DataFrame) -> DataFrame:
    """Return one row per team, with its raw names sorted in code-point order as `members`."""
    members = sort_array(collect_list("raw_name"))
    return appearances.groupBy(*TEAM_KEY).agg(members.alias("members"))


def aggregate_member_pairs(lineups: DataFrame, *value_cols: str) -> DataFrame:
    """Sum `value_cols` across lineups for each (`name_a`, `name_b`) pair of sorted `members`.

    Identical lineups are pre-aggregated so their pairs are generated only once. Oversized teams
    are split into bands to distribute the work.
    """
    size = F.size("members")
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    return (
        lineups.filter(size > 1)
        .withColumn("band", explode(sequence(lit(1), size, lit(MEMBERS_PER_BAND))))
        .groupBy(F.slice("members", "band", size).alias("members"))
        .agg(*sum_exprs)
        .select(
            "*",
            posexplode(F.slice("members", 1, MEMBERS_PER_BAND)).alias("slot", "name_a"),
        )
        .withColumn("name_b", explode(F.slice("members", col("slot") + 2, size)))
        .groupBy("name_a", "name_b")
        .agg(*sum_exprs)
    )


def build_teammate_edges(appearances: DataFrame) -> DataFrame:
    """Build teammate graph edges from `a` to `b`, with their shared team count as `weight`."""
    pairs = aggregate_member_pairs(
        build_lineups(appearances).withColumn("weight", lit(1)), "weight"
    )
    return pairs.toDF("a", "b", "weight")


def best_finishes(appearances: DataFrame) -> DataFrame:
    """Return each player's best (lowest) `placement` per tournament."""
    return appearances.groupBy("event_id", "player_name").agg(
        F.min("placement").alias("placement")
    )


def count_field_placements(entrants: DataFrame) -> DataFrame:
    """Count the better-placed, tied and total entrants for each tournament and placement."""
    counts = entrants.groupBy("event_id", "placement").agg(count("*").alias("n_level"))
    counts = range_partition(counts, "event_id", "placement")
    event_totals = counts.groupBy("event_id").agg(F.sum("n_level").alias("n_field"))
    counts = with_sum_before(counts, ["event_id"], col("n_level"), "n_ahead")
    return skew_aware_join(counts, event_totals, "event_id").select(
        "event_id", "placement", "n_ahead", "n_level", "n_field"
    )


def with_wins(finishes: DataFrame) -> DataFrame:
    """Add `n_field` and `wins` (opponents outplaced, ties count half); drop unopposed finishes."""
    finishes = materialize(finishes)
    placement_counts = count_field_placements(finishes).filter(col("n_field") > 1)
    wins = col("n_field") - col("n_ahead") - (col("n_level") + 1) / 2
    return finishes.join(placement_counts, ["event_id", "placement"]).withColumn(
        "wins", wins
    )


def join_matching_species(names: DataFrame, species: DataFrame) -> DataFrame:
    """Join rows to every species whose name is an exact, prefix or suffix match for `raw_name`.

    Form names add words before or after the species name, so only whole words are matched.
    """
    return affix_join(names, "raw_name", species, "species_name")


def resolve_species_ids(appearances: DataFrame, species: DataFrame) -> DataFrame:
    """Map each matched `raw_name` to one `species_id`, by longest species name, then lowest id."""
    matches = join_matching_species(appearances.select("raw_name").distinct(), species)
    best_matches = first_per_key(
        matches, ["raw_name"], -length("species_name"), "species_id"
    )
    return best_matches.select("raw_name", "species_id")
