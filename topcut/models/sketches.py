"""Approximate per-form statistics computed with mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from topcut.results import count_field_placements, distinct_teams
from topcut.sources.inputs import read_table, read_tables
from topcut.sources.scratch import materialize
from topcut.sources.warehouse import Warehouse
from topcut.tables import APPEARANCES, TOURNAMENTS, Table

PLAYER_SKETCHES = Table(
    "player_sketches",
    {
        "raw_name": "string",
        "era": "string",
        "n_appearances": "bigint",
        "players": "binary",
    },
)

# HyperLogLog with 2^13 buckets has a standard error of about 1.2%.
SKETCH_BITS = 13

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_distinct_players(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the distinct player count for each form, per era and overall.

    Writes one HyperLogLog sketch per form and era. Overall counts are computed by merging these
    sketches, which avoids a second scan of the results.
    """
    sketches = sketch_players(*read_tables(spark, source, TOURNAMENTS, APPEARANCES))
    return estimate_players(Warehouse(spark, target).replace(PLAYER_SKETCHES, sketches))


def sketch_players(tournaments: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return the exact appearance count and an HLL sketch of players per raw name and era."""
    # Hash first so that empty names are counted; the sketch ignores empty strings.
    player_sketch = hll_sketch_agg(xxhash64("player_name"), SKETCH_BITS)
    return (
        appearances.join(tournaments.select("event_id", "era"), "event_id", "left")
        .groupBy("raw_name", "era")
        .agg(count("*").alias("n_appearances"), player_sketch.alias("players"))
    )


def estimate_players(sketches: DataFrame) -> DataFrame:
    """Estimate player counts for the "era" and "all" scopes. Sketches may span multiple batches."""
    return (
        sketches.groupingSets([["raw_name", "era"], ["raw_name"]], "raw_name", "era")
        .agg(
            when(grouping("era") == 1, "all").otherwise("era").alias("scope"),
            F.sum("n_appearances").alias("n_appearances"),
            hll_sketch_estimate(hll_union_agg("players")).alias("n_players"),
        )
        .select("raw_name", "scope", "era", "n_appearances", "n_players")
    )


def approx_finish_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of the relative finish of each form's teams.

    A team's finish is the fraction of teams in its tournament that placed better, so 0 is best.
    """
    return estimate_finish_quantiles(read_table(spark, source, APPEARANCES))


def estimate_finish_quantiles(appearances: DataFrame) -> DataFrame:
    """Return approximate `QUANTILES` per raw name. Each is an observed finish for that name."""
    finishes = count_field_placements(distinct_teams(appearances)).select(
        "event_id", "placement", (col("n_ahead") / col("n_field")).alias("finish")
    )
    quantiles = percentile_approx("finish", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        appearances.join(materialize(finishes), ["event_id", "placement"])
        .groupBy("raw_name")
        .agg(
            count("*").alias("n_appearances"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
