"""K-means clustering of teams by lineup within each era."""

from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from topcut.results import events_with_era, build_lineups
from topcut.session import run_concurrently
from topcut.sources.inputs import read_tables
from topcut.sources.scratch import materialize
from topcut.tables import APPEARANCES, TEAM_KEY, TOURNAMENTS

NUM_ARCHETYPES = 8

# Feature hashing keeps the centroid size fixed regardless of the number of distinct names.
HASHED_DIMENSIONS = 1 << 15


def team_archetypes(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Cluster each era's teams into up to eight archetypes using k-means on their members."""
    return cluster_teams(*read_tables(spark, source, TOURNAMENTS, APPEARANCES), seed)


def cluster_teams(
    tournaments: DataFrame, appearances: DataFrame, seed: int = 0
) -> DataFrame:
    """Return one row per team with a known era, labelled with its `archetype`.

    Identical lineups within an era get the same archetype.
    """
    teams = build_lineups(appearances).join(events_with_era(tournaments), "event_id")
    # Partition by a hash of the era, since not every era label is a valid directory name.
    teams = materialize(
        teams.withColumn("era_key", xxhash64("era")), folders_by="era_key"
    )

    def cluster_era(era_key: int) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="members",
            outputCol="features",
            numFeatures=HASHED_DIMENSIONS,
            binary=True,
        )
        vectors = hashing_tf.transform(teams.filter(col("era_key") == era_key))
        # The block solver fails on an era with fewer distinct lineups than archetypes.
        kmeans = KMeans(
            k=NUM_ARCHETYPES,
            seed=seed,
            tol=0.01,
            solver="row",
            predictionCol="archetype",
        )
        return kmeans.fit(vectors).transform(vectors).drop("features")

    era_keys = teams.select("era_key").distinct().collect()
    era_results = run_concurrently(
        teams.sparkSession, [partial(cluster_era, key) for (key,) in era_keys]
    )
    empty_result = teams.limit(0).withColumn("archetype", lit(0))
    return reduce(DataFrame.unionByName, era_results, empty_result).select(
        *TEAM_KEY, "era", "archetype"
    )
