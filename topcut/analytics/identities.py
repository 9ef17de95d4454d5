"""Player name canonicalisation and identity resolution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    md5,
    min_by,
    regexp_replace,
    struct,
    to_json,
)

from topcut.functions.text import null_if_empty, normalise_name, normalise_whitespace
from topcut.operators.joins import skew_aware_join
from topcut.results import dated_events, distinct_teams
from topcut.sources.inputs import read_table, read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, TEAM_KEY, TOURNAMENTS

# A profile is a (name, country) pair, the smallest unit assigned to a player.
PROFILE_KEY = ("identity_name", "country")

# Club and sponsor tags, in brackets, parentheses or braces.
TAG_PATTERN = r"\[[^\[\]]*\]|\([^()]*\)|\{[^{}]*\}"

# Minimum count and share of a name's tournaments for a country to be treated as a home country
# rather than a data entry error.
HOME_MIN_EVENTS = 3
HOME_MIN_SHARE = 0.05

# Maximum overlap and gap between two profiles' date ranges to count as one player relocating.
RELOCATION_OVERLAP_DAYS = 90
RELOCATION_GAP_DAYS = 5 * 365


def player_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Map names differing only in case, whitespace or Unicode form to the most common spelling."""
    return canonicalise_player_names(read_table(spark, source, APPEARANCES))


def canonicalise_player_names(appearances: DataFrame) -> DataFrame:
    """Return one row per player name, with its `normal_name` and that group's `preferred_name`."""
    spellings = materialize(
        distinct_teams(appearances)
        .groupBy("player_name")
        .agg(count("*").alias("n_teams"))
        .withColumn("normal_name", normalise_name(col("player_name")))
    )
    preferred_names = spellings.groupBy("normal_name").agg(
        min_by("player_name", struct(-col("n_teams"), "player_name")).alias(
            "preferred_name"
        ),
        count("*").alias("n_spellings"),
    )
    return skew_aware_join(spellings, preferred_names, "normal_name").select(
        "player_name", "normal_name", "preferred_name", "n_teams", "n_spellings"
    )


def resolve_player_identities(spark: SparkSession, source: str) -> DataFrame:
    """Assign each team a player ID, matching across tags, spelling variants and country changes.

    Names match if they are equal after normalisation and tag removal. All teams with a matching
    name are assigned to one player from that name's most frequent country. A profile from another
    country is treated as a different player if it has a different placement in the same tournament,
    or an established career whose dates rule out a relocation.

    Returns one row per team with `player_id`, the cleaned `identity_name` and `home_country`. The
    ID is a hash of the latter two, so it is deterministic across reruns.
    """
    return identify_players(*read_tables(spark, source, TOURNAMENTS, APPEARANCES))


def identify_players(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return one row per team with its resolved player identity."""
    names = materialize(
        appearances.select("player_name")
        .distinct()
        .withColumn("identity_name", _strip_tags(normalise_name(col("player_name"))))
    )
    entries = materialize(
        appearances.groupBy(*TEAM_KEY)
        .agg(F.min(null_if_empty(col("player_country"))).alias("country"))
        .join(names, "player_name")
    )
    careers = materialize(
        _aggregate_careers(entries.join(dated_events(tournaments), "event_id", "left"))
    )
    country = col("country")
    main_country = col("main_home")
    main_countries = careers.filter(country == main_country).select(
        "identity_name", main_country
    )
    entries = entries.join(main_countries, "identity_name", "left")

    conflicting_profiles = (
        _find_co_occurring_profiles(entries)
        .union(_find_timeline_conflicts(careers))
        .distinct()
    )
    identity_hash = md5(to_json(array("identity_name", "home_country")))
    return (
        skew_aware_join(
            entries,
            conflicting_profiles.withColumn("own_home", country),
            PROFILE_KEY,
            "left",
        )
        .withColumn("home_country", coalesce("own_home", main_country))
        .select(
            *TEAM_KEY, identity_hash.alias("player_id"), "identity_name", "home_country"
        )
    )


def _strip_tags(name: Column) -> Column:
    """Remove tags from a name, falling back to the original if the result is empty."""
    return coalesce(
        null_if_empty(normalise_whitespace(regexp_replace(name, TAG_PATTERN, " "))),
        name,
    )


def _aggregate_careers(entries: DataFrame) -> DataFrame:
    """Compute the tournament count and date range for each name and country.

    The `main` column describes the name's most frequent profile.
    """
    name_window = Window.partitionBy("identity_name")
    main_profile = F.min(struct(-col("n_events"), "country", "first", "last"))
    return (
        entries.filter(col("country").isNotNull())
        .groupBy(*PROFILE_KEY)
        .agg(
            count_distinct("event_id").alias("n_events"),
            F.min("played_on").alias("first"),
            F.max("played_on").alias("last"),
        )
        .withColumn("share", col("n_events") / F.sum("n_events").over(name_window))
        .withColumn("main", main_profile.over(name_window))
        .withColumn("main_home", col("main.country"))
    )


def _find_co_occurring_profiles(entries: DataFrame) -> DataFrame:
    """Find profiles that placed differently from the name's main profile in the same tournament."""
    join_keys = ["identity_name", "event_id"]
    is_main = col("country") == col("main_home")
    main_placements = (
        entries.filter(is_main)
        .groupBy(join_keys)
        .agg(F.min("placement").alias("taken"))
    )
    co_occurrences = skew_aware_join(
        entries.filter(~is_main), main_placements, join_keys
    )
    return co_occurrences.filter(col("placement") != col("taken")).select(*PROFILE_KEY)


def _find_timeline_conflicts(careers: DataFrame) -> DataFrame:
    """Find established profiles whose overlap or gap with the main profile rules out relocation."""
    is_established = (col("n_events") >= HOME_MIN_EVENTS) & (
        col("share") >= HOME_MIN_SHARE
    )
    gap_days = datediff("first", "main.last"), datediff("main.first", "last")
    is_relocation = greatest(*gap_days).between(
        -RELOCATION_OVERLAP_DAYS, RELOCATION_GAP_DAYS
    )
    return careers.filter(is_established & ~is_relocation).select(*PROFILE_KEY)
