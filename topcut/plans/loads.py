"""Full-load jobs that each overwrite a stored table from one type of input."""

from pyspark.sql import DataFrame, SparkSession

from topcut.ingest.catalog import CATALOG_FINDINGS, extract_catalog
from topcut.ingest.cleaning import (
    clean_appearances,
    clean_tournaments,
    latest_details,
    latest_standings,
)
from topcut.ingest.rejects import STANDINGS_REJECTS, TOURNAMENT_REJECTS, fail_on_rejects
from topcut.sources.inputs import read_table, read_tables
from topcut.sources.page_files import read_crawl_folder
from topcut.sources.warehouse import Warehouse
from topcut.tables import (
    APPEARANCES,
    CATALOG_PAGES,
    RULESET_ERAS,
    SCRAPED_STANDINGS,
    SCRAPED_TOURNAMENTS,
    SITE_PAGES,
    SPECIES,
    TOURNAMENTS,
)


def load_tournaments(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the tournaments table with the latest scraped details, mapping rulesets to eras.

    If the latest record is rejected, the load does not fall back to an older one. With `strict`,
    rejected records fail the job instead of being quarantined.
    """
    scraped, ruleset_eras = read_tables(
        spark, source, SCRAPED_TOURNAMENTS, RULESET_ERAS
    )
    valid_rows, rejects = clean_tournaments(latest_details(scraped), ruleset_eras)
    if strict:
        fail_on_rejects(rejects)
    warehouse = Warehouse(spark, target)
    warehouse.publish(
        *warehouse.draft_all({TOURNAMENTS: valid_rows, TOURNAMENT_REJECTS: rejects})
    )
    return warehouse.read(TOURNAMENTS)


def load_appearances(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the appearances table with the latest standings, one row per team member."""
    scraped = read_table(spark, source, SCRAPED_STANDINGS)
    valid_rows, rejects = clean_appearances(latest_standings(scraped))
    if strict:
        fail_on_rejects(rejects)
    warehouse = Warehouse(spark, target)
    warehouse.publish(
        *warehouse.draft_all({APPEARANCES: valid_rows, STANDINGS_REJECTS: rejects})
    )
    return warehouse.read(APPEARANCES)


def ingest_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the species table with the catalog page entries and report what was skipped."""
    species, findings = extract_catalog(read_table(spark, source, CATALOG_PAGES))
    warehouse = Warehouse(spark, target)
    warehouse.publish(
        *warehouse.draft_all({SPECIES: species, CATALOG_FINDINGS: findings})
    )
    return warehouse.read(SPECIES)


def import_page_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load a crawl directory's HTML files and fetch manifest into the page table."""
    return Warehouse(spark, target).replace(
        SITE_PAGES, read_crawl_folder(spark, source)
    )
