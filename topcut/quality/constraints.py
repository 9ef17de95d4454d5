"""Primary key and domain checks that catch violations before they break a load."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode_outer, lit

from topcut.functions.text import parse_integer
from topcut.operators.keys import find_key_violations
from topcut.sources.inputs import read_tables
from topcut.tables import (
    APPEARANCES,
    RULESET_ERAS,
    SCRAPED_STANDINGS,
    SCRAPED_TOURNAMENTS,
    SPECIES,
    TOURNAMENTS,
)


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate and null keys in scraped tournaments, team entries and species names.

    Checks run on the raw input, so exact duplicates count. A null or empty team counts as one
    null entry. Columns outside a check's key are null.
    """
    details, standings, species = read_tables(
        spark, source, SCRAPED_TOURNAMENTS, SCRAPED_STANDINGS, SPECIES
    )
    entries = standings.withColumn("member_name", explode_outer("team"))
    entry_key = ["event_id", "scraped_at", "placement", "player", "member_name"]
    checks = {
        "tournaments": (details, ["event_id"]),
        "appearances": (entries.filter(~col("member_name").eqNullSafe("")), entry_key),
        "species_names": (
            species.select("species_name").toDF("member_name"),
            ["member_name"],
        ),
    }
    reports = [
        find_key_violations(df, key).withColumn("check_name", lit(name))
        for name, (df, key) in checks.items()
    ]
    report = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
    return report.select("check_name", *entry_key, "reason", "n_rows")


def check_domains(spark: SparkSession, source: str) -> DataFrame:
    """Report unknown rulesets and eras, non-integer counts, and invalid placements.

    Nulls are never reported, and a blank ruleset is allowed.
    """
    details, standings = read_tables(
        spark, source, SCRAPED_TOURNAMENTS, SCRAPED_STANDINGS
    )
    eras, tournaments, appearances = read_tables(
        spark, source, RULESET_ERAS, TOURNAMENTS, APPEARANCES
    )
    details_with_ruleset = details.filter(col("ruleset") != "")
    violations = [
        (
            SCRAPED_TOURNAMENTS,
            "ruleset",
            details_with_ruleset.join(eras, "ruleset", "left_anti"),
        ),
        (
            SCRAPED_TOURNAMENTS,
            "num_players",
            details.filter(_not_integer("num_players")),
        ),
        (SCRAPED_STANDINGS, "placement", standings.filter(_not_integer("placement"))),
        (TOURNAMENTS, "era", tournaments.join(eras, "era", "left_anti")),
        (APPEARANCES, "placement", appearances.filter(col("placement") < 1)),
    ]
    invalid_values = [
        df.filter(col(column).isNotNull()).select(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).cast("string").alias("bad_value"),
            "event_id",
        )
        for table, column, df in violations
    ]
    return (
        reduce(DataFrame.unionByName, invalid_values)
        .groupBy("table_name", "column_name", "bad_value")
        .agg(count("*").alias("n_rows"), count_distinct("event_id").alias("n_events"))
    )


def _not_integer(column: str) -> Column:
    return parse_integer(col(column)).isNull()
