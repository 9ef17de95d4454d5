"""Form embeddings from teammate co-occurrence, and substitute recommendations based on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from topcut.operators.graph import symmetrize_edges, connected_components
from topcut.operators.spectral import find_most_similar, spectral_embedding
from topcut.results import build_teammate_edges
from topcut.session import run_concurrently
from topcut.sources.inputs import read_table
from topcut.sources.scratch import materialize
from topcut.sources.warehouse import Warehouse
from topcut.tables import APPEARANCES, Table

FORM_VECTORS = Table(
    "form_vectors", {"raw_name": "string", "vector": "array<double>"}, key=("raw_name",)
)

EMBEDDING_DIMENSIONS = 48
MAX_SUBSTITUTES = 5

# Pseudocount added to observed and expected counts, so one co-occurrence cannot give a high PMI.
PRIOR_LINKS = 2


def member_substitutes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Learn an embedding for each form from its teammates and return its top five substitutes.

    A form's profile is its positive pointwise mutual information (PPMI) with every other form.
    The stored embedding projects that profile onto the dominant subspace of the PPMI matrix.
    A substitute is a form with a similar embedding that is not itself a preferred (positive PMI)
    teammate: it is played with the same teammates, but in place of the form.

    The top five are exact, with ties broken by ascending name. Candidates must be in the same
    connected component of the PPMI graph, since any similarity across components is spurious.
    """
    profiles = build_teammate_profiles(read_table(spark, source, APPEARANCES))

    def write_embeddings() -> DataFrame:
        vectors = spectral_embedding(profiles, EMBEDDING_DIMENSIONS).toDF(
            *FORM_VECTORS.columns
        )
        return (
            Warehouse(spark, target).replace(FORM_VECTORS, vectors).toDF("a", "vector")
        )

    def find_components() -> DataFrame:
        return connected_components(profiles.select("a", "b")).select(
            col("node").alias("a"), col("component").alias("group")
        )

    vectors, groups = run_concurrently(spark, [write_embeddings, find_components])
    top_k = find_most_similar(
        materialize(vectors.join(groups, "a")), MAX_SUBSTITUTES, profiles
    )
    return top_k.toDF("raw_name", "substitute_rank", "substitute", "similarity")


def build_teammate_profiles(appearances: DataFrame) -> DataFrame:
    """Return form pairs (`a`, `b`) with their smoothed PMI as `weight`, where it is positive."""
    edges = symmetrize_edges(materialize(build_teammate_edges(appearances)))
    degrees = materialize(edges.groupBy("a").agg(F.sum("weight").alias("n_links")))
    expected = col("n_a") / degrees.select(F.sum("n_links")).scalar() * col("n_b")
    pmi = log((col("weight") + PRIOR_LINKS) / (expected + PRIOR_LINKS))
    return materialize(
        edges.join(degrees.toDF("a", "n_a"), "a")
        .join(degrees.toDF("b", "n_b"), "b")
        .select("a", "b", pmi.alias("weight"))
        .filter(col("weight") > 0)
    )
