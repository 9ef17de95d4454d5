"""Confidence intervals for ranking scores, using a tournament-level Poisson bootstrap."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, percentile, posexplode, stddev_samp, when

from topcut.functions.scoring import (
    STANDARD_SCORING,
    Scoring,
    compute_score_tenths,
    made_top_cut,
    score_from_tenths,
)
from topcut.ranking.greatness import count_scoring_results, score_names
from topcut.results import classify_results, join_matching_species
from topcut.sources.inputs import read_tables
from topcut.sources.scratch import materialize
from topcut.tables import RANKING_INPUTS

REPLICATES = 400


def ranking_uncertainty(
    spark: SparkSession, source: str, scoring: Scoring = STANDARD_SCORING, seed: int = 0
) -> DataFrame:
    """Estimate a confidence interval for each species' score by resampling whole tournaments.

    Each of the 400 replicates gives every tournament a Poisson weight shared by all species.
    Longevity bonuses are fixed at their values in the full ranking. `low_score` and `high_score`
    are the bounds of the 95% percentile interval.
    """
    return bootstrap_scores(*read_tables(spark, source, *RANKING_INPUTS), scoring, seed)


def bootstrap_scores(
    tournaments: DataFrame,
    appearances: DataFrame,
    species: DataFrame,
    scoring: Scoring = STANDARD_SCORING,
    seed: int = 0,
) -> DataFrame:
    """Return the exact score and bootstrap summary statistics for each ranked species."""
    name_scores = score_names(count_scoring_results(tournaments, appearances), scoring)
    matches = join_matching_species(name_scores, species)
    bonuses = materialize(matches.select("raw_name", "species_id", "longevity"))
    # Aggregating before the repartition limits each tournament to one row per catalog species.
    contributions = (
        classify_results(appearances.where(made_top_cut()), tournaments)
        .join(bonuses, "raw_name")
        .groupBy("event_id", "species_id")
        .agg(
            F.sum(compute_score_tenths(scoring.earnings(), col("longevity"))).alias(
                "tenths"
            )
        )
        .repartition("event_id")
        .sortWithinPartitions("event_id")
    )

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            events, event_indices = np.unique(batch.event_id, return_inverse=True)
            weights = np.stack(
                [draw_bootstrap_weights(int(event), seed) for event in events]
            )
            tenths = batch.tenths.to_numpy()
            for species_id, row_indices in batch.groupby("species_id").indices.items():
                scores = tenths[row_indices] @ weights[event_indices[row_indices]]
                totals[species_id] = totals.get(species_id, 0) + scores
        if totals:
            yield pd.DataFrame(
                {"species_id": list(totals), "tenths": list(totals.values())}
            )

    is_observed = col("replicate") == 0
    replicate_score = when(~is_observed, col("tenths") / 10)
    return (
        contributions.mapInPandas(resample, "species_id bigint, tenths array<bigint>")
        .select("species_id", posexplode("tenths").alias("replicate", "tenths"))
        .groupBy("species_id", "replicate")
        .agg(F.sum("tenths").alias("tenths"))
        .groupBy("species_id")
        .agg(
            score_from_tenths(F.max(when(is_observed, col("tenths")))).alias(
                "greatness_metric"
            ),
            avg(replicate_score).alias("mean_score"),
            stddev_samp(replicate_score).alias("std_error"),
            percentile(replicate_score, 0.025).alias("low_score"),
            percentile(replicate_score, 0.975).alias("high_score"),
        )
    )


def draw_bootstrap_weights(event_id: int, seed: int) -> np.ndarray:
    """Return a tournament's weights: 1 for the observed sample, then a Poisson draw per replicate.

    Draws depend only on `event_id` and `seed`, so they are stable across tasks, retries and reruns.
    """
    draws = np.random.default_rng([seed, event_id % 2**64]).poisson(1.0, REPLICATES)
    return np.concatenate(([1], draws))
