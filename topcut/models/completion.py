"""Team completion recommendations based on association rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    datediff,
    desc,
    explode,
    flatten,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    year,
)

from topcut.models.forecasts import FORECAST_START_YEAR
from topcut.operators.graph import symmetrize_edges
from topcut.operators.ordering import range_partition, with_sum_before
from topcut.results import (
    TEAM_SIZE,
    dated_events,
    build_lineups,
    aggregate_member_pairs,
)
from topcut.session import get_shuffle_partitions
from topcut.sources.inputs import read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, TEAM_KEY, TOURNAMENTS

# Usage drifts over time, so a team's weight halves per year before the latest training team.
HALF_LIFE_DAYS = 365

# Weight of the latest training team. Weights are integers, so summation order cannot affect ties.
FULL_WEIGHT = 1 << 20

# Smooth rule confidence with this many pseudo-counterexamples to discount low-support rules.
PRIOR_TEAMS = 5

# Broadcast the top rules for this many of the most frequent names. The rest use a regular join.
MAX_COMMON_ANTECEDENTS = 50_000


def team_completion(
    spark: SparkSession, source: str, from_year: int = FORECAST_START_YEAR
) -> DataFrame:
    """Hold out and predict each member of every team from `from_year` (default 2024) onwards.

    Association rules ("teams with X also have Y") are mined from earlier teams. The suggestion is
    the consequent of the highest-confidence rule matching the remaining members, or the most
    popular name if no rule matches.
    """
    return complete_teams(
        *read_tables(spark, source, TOURNAMENTS, APPEARANCES), from_year
    )


def complete_teams(
    tournaments: DataFrame,
    appearances: DataFrame,
    from_year: int = FORECAST_START_YEAR,
    common_cues: int = MAX_COMMON_ANTECEDENTS,
) -> DataFrame:
    """Return one suggestion per held-out member of each recent team with at least two members."""
    teams = materialize(
        build_lineups(appearances).join(dated_events(tournaments), "event_id")
    )
    is_training = year("played_on") < from_year
    rules = materialize(_rank_rules(teams.filter(is_training)))
    recent = _with_rules(
        teams.filter(~is_training & (size("members") > 1)), rules, common_cues
    )
    has_all_rules = size("rules") == size("members")
    remaining = materialize(recent.filter(~has_all_rules).select(*TEAM_KEY, "members"))
    return _complete_from_attached_rules(recent.filter(has_all_rules)).unionByName(
        _complete_by_join(remaining, rules)
    )


def _with_rules(teams: DataFrame, rules: DataFrame, common_cues: int) -> DataFrame:
    """Attach the rules that a standard-size team may need, without shuffling the teams.

    `rules` holds one list per common name among the first `TEAM_SIZE` distinct members.
    `last_resorts` holds the fallback rules, which have a null antecedent (`cue`).
    """
    top_rules = rules.filter(col("place") < TEAM_SIZE)
    top_rules = top_rules.select(
        "trigger.cue", struct("precedence", "name").alias("rule")
    )
    antecedent_counts = (
        teams.select(explode("members").alias("cue")).groupBy("cue").count()
    )
    rule_lists = materialize(
        antecedent_counts.orderBy(desc("count"), "cue")
        .limit(common_cues)
        .join(top_rules, "cue", "left")
        .groupBy("cue")
        .agg(collect_list("rule").alias("rules"))
    )
    rule_cols = [f"rules_{slot}" for slot in range(TEAM_SIZE)]
    for slot, col_name in enumerate(rule_cols):
        teams = teams.withColumn("cue", get(array_distinct("members"), slot))
        teams = teams.join(broadcast(rule_lists.toDF("cue", col_name)), "cue", "left")
    fallback_rules = (
        top_rules.filter(col("cue").isNull()).agg(collect_list("rule")).scalar()
    )
    matched_rules = array_compact(array(*rule_cols)).alias("rules")
    return teams.select(
        *TEAM_KEY, "members", matched_rules, fallback_rules.alias("last_resorts")
    )


def _complete_from_attached_rules(teams: DataFrame) -> DataFrame:
    """Compute suggestions for teams that have rules attached for every member."""

    def is_allowed(rule: Column) -> Column:
        return (rule["name"] == col("hidden_name")) | ~array_contains(
            "members", rule["name"]
        )

    active_rules = flatten(F.filter("rules", lambda _, slot: slot != col("slot")))
    best_rule = array_min(F.filter(concat(active_rules, "last_resorts"), is_allowed))
    held_out = teams.select("*", posexplode("members").alias("slot", "hidden_name"))
    return held_out.select(
        *TEAM_KEY, "hidden_name", best_rule["name"].alias("suggested_name")
    )


def _complete_by_join(teams: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute suggestions by joining to the rules. Supports any team size and any names."""
    members = teams.select(
        *TEAM_KEY,
        size("members").alias("size"),
        posexplode("members").alias("slot", "name"),
    )
    candidates = materialize(
        required_rule_keys(members)
        .join(rules, ["trigger", "place"])
        .join(members, [*TEAM_KEY, "name"], "left")
        # A rule that suggests a member applies only when that member is held out. For rules that
        # suggest non-members, keep the best per antecedent.
        .groupBy(
            *TEAM_KEY,
            when(col("slot").isNotNull(), col("name")).alias("hidden_name"),
            when(col("slot").isNull(), col("trigger")).alias("trigger"),
        )
        .agg(F.min(struct("precedence", "name", "trigger.cue")).alias("rule"))
    )
    # Holding out a member removes one antecedent, so a team's top two non-member rules suffice.
    non_member_rules = (
        candidates.filter(col("hidden_name").isNull())
        .groupBy(*TEAM_KEY)
        .agg(F.slice(sort_array(collect_list("rule")), 1, 2).alias("two"))
    )
    active_rules = F.filter(
        "two", lambda rule: ~rule["cue"].eqNullSafe(col("hidden_name"))
    )
    suggestion = least(get(active_rules, 0), "rule")["name"].alias("suggested_name")
    join_keys = [*TEAM_KEY, "hidden_name"]
    return (
        members.withColumnRenamed("name", "hidden_name")
        .join(non_member_rules, list(TEAM_KEY), "left")
        .join(candidates, join_keys, "left")
        .select(*join_keys, suggestion)
    )


def required_rule_keys(members: DataFrame) -> DataFrame:
    """Return the join keys (`trigger`, `place`) of every rule that each team may need.

    Each member is an antecedent, and every team also gets the null antecedent for the popularity
    fallback. A team of size n excludes fewer than n names, so the top n rules of each suffice.
    """
    antecedents = when(col("slot") == 0, array("name", lit(None))).otherwise(
        array("name")
    )
    return (
        members.select(*TEAM_KEY, "size", explode(antecedents).alias("cue"))
        .repartition(get_shuffle_partitions(members.sparkSession), *TEAM_KEY, "cue")
        .withColumn("place", explode(sequence(lit(0), col("size") - 1)))
        .select(*TEAM_KEY, struct("cue").alias("trigger"), "place")
    )


def _rank_rules(teams: DataFrame) -> DataFrame:
    """Mine association rules from `trigger` to `name`, ranked within each trigger by `place`.

    Ascending `precedence` orders all rules from best to worst.
    """
    age_days = datediff(teams.select(F.max("played_on")).scalar(), "played_on")
    weight = ceil(FULL_WEIGHT * F.pow(0.5, age_days / HALF_LIFE_DAYS))
    weighted = teams.select("members", weight.alias("weight"))
    usage = materialize(
        weighted.select(explode("members").alias("name"), "weight")
        .groupBy("name")
        .agg(F.sum("weight").alias("used"))
    )
    member_rules = (
        symmetrize_edges(
            aggregate_member_pairs(weighted, "weight").toDF("a", "b", "weight")
        )
        .toDF("cue", "name", "weight")
        .join(usage.toDF("cue", "used"), "cue")
        .select(
            "cue", "name", -col("weight") / (col("used") + PRIOR_TEAMS * FULL_WEIGHT)
        )
    )
    fallback_rules = usage.select(lit(None).cast("string"), "name", 1 / col("used"))
    rules = member_rules.union(fallback_rules).toDF("cue", "name", "precedence")
    ordered = range_partition(rules, "cue", "precedence", "name")
    ranked = with_sum_before(ordered, ["cue"], lit(1), "place")
    return ranked.select(struct("cue").alias("trigger"), "place", "name", "precedence")
