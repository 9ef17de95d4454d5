"""The effect of each form on a team's finish, controlling for the player and other members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    monotonically_increasing_id,
)

from topcut.operators.regression import fit_additive_effects
from topcut.results import (
    build_form_index,
    build_lineups,
    with_encoded_forms,
    with_wins,
)
from topcut.sources.inputs import read_table
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES

BASELINE_FINISH = 0.5

# Shrinks each effect towards zero, equivalent to observing it in this many extra average teams.
L2_PENALTY = 10.0


def member_impact(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each form's effect on a finish, controlling for the player and other members.

    A team's score is the fraction of its tournament's other teams that it outplaced, with ties
    counting as half. Teams without opponents are excluded. Ridge regression models the score as
    0.5 plus a player effect and one effect per member. `mean_score` is the unadjusted mean over a
    form's `n_teams`, and `adjusted_score` is 0.5 plus its effect. A form that is merely popular
    with strong players has a high mean score but an average adjusted score.
    """
    return fit_adjusted_scores(read_table(spark, source, APPEARANCES))


def fit_adjusted_scores(
    appearances: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Score each raw name on a team with opponents, however rare. Names are matched exactly."""
    score = col("wins") / (col("n_field") - 1)
    form_index = build_form_index(appearances)
    teams = materialize(
        with_wins(build_lineups(with_encoded_forms(appearances, form_index))).select(
            monotonically_increasing_id().alias("case_id"),
            (score - BASELINE_FINISH).alias("outcome"),
            "player_name",
            array_distinct("members").alias("members"),
        )
    )
    team_members = teams.withColumn("number", explode("members")).drop("members")
    effects = fit_additive_effects(team_members, penalty, group="player_name")
    return effects.join(form_index, "number").select(
        "raw_name",
        col("n_cases").alias("n_teams"),
        (BASELINE_FINISH + col("mean_outcome")).alias("mean_score"),
        (BASELINE_FINISH + col("effect")).alias("adjusted_score"),
    )
