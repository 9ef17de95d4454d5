"""Schemas and primary keys for the input tables and the four warehouse tables."""

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    `key` is the primary key, validated on every write. `order` is the on-disk sort order, with a
    "-" prefix for descending columns. `bucket` is a SQL expression over the leading column that
    assigns each row to a numbered partition, so updates only touch the affected partitions.
    """

    name: str
    columns: dict[str, str] = field(hash=False)
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    bucket: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def sort_order(self) -> list[Column]:
        return [
            desc(name[1:]) if name.startswith("-") else asc(name) for name in self.order
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.select(
            [col(name).cast(dtype) for name, dtype in self.columns.items()]
        )

    def variant(self, name: str, **extra_columns: str) -> "Table":
        """Return a copy of this table definition with a new name and optional extra columns."""
        return replace(self, name=name, columns=self.columns | extra_columns)


TEAM_KEY = ("event_id", "placement", "player_name")

# Adjacent values share a bucket, so new tournaments or days touch only a few buckets. Bucket IDs
# wrap around modulo MAX_BUCKETS, which caps the number of buckets per table.
MAX_BUCKETS = 1 << 16
EVENT_BUCKET = f"pmod(event_id DIV 1024, {MAX_BUCKETS})"


def day_bucket(timestamp_col: str) -> str:
    """Return a SQL expression that buckets a timestamp column by day."""
    return f"pmod(unix_seconds({timestamp_col}) DIV 86400, {MAX_BUCKETS})"


WEB_PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})

CATALOG_PAGES = WEB_PAGES.variant("catalog_pages")

SITE_PAGES = Table(
    "site_pages",
    {"page_id": "bigint", "url": "string", "fetched_at": "timestamp", "html": "string"},
    key=("page_id",),
)

TOURNAMENT_DETAILS = {
    "date_text": "string",
    "event_country": "string",
    "title": "string",
    "num_players": "string",
    "winner": "string",
    "ruleset": "string",
}

SCRAPED_TOURNAMENTS = Table(
    "scraped_tournaments",
    {"event_id": "bigint", "scraped_at": "timestamp"} | TOURNAMENT_DETAILS,
)

STANDING_COLUMNS = {
    "row_no": "int",
    "placement": "string",
    "player": "string",
    "country": "string",
    "team": "array<string>",
}

SCRAPED_STANDINGS = Table(
    "scraped_standings",
    {"event_id": "bigint", "scraped_at": "timestamp"} | STANDING_COLUMNS,
)

RULESET_ERAS = Table(
    "ruleset_eras", {"ruleset": "string", "era": "string"}, key=("ruleset",)
)

TOURNAMENTS = Table(
    "tournaments",
    {
        "event_id": "bigint",
        "event_date": "string",
        "event_country": "string",
        "event_name": "string",
        "num_players": "int",
        "winner": "string",
        "era": "string",
    },
    key=("event_id",),
    order=("event_id",),
    bucket=EVENT_BUCKET,
)

APPEARANCES = Table(
    "appearances",
    {
        "event_id": "bigint",
        "placement": "int",
        "player_name": "string",
        "player_country": "string",
        "raw_name": "string",
    },
    key=(*TEAM_KEY, "raw_name"),
    order=(*TEAM_KEY, "raw_name"),
    bucket=EVENT_BUCKET,
)

SPECIES = Table(
    "species",
    {
        "species_id": "bigint",
        "species_name": "string",
        "type_1": "string",
        "type_2": "string",
        "img_url": "string",
    },
    key=("species_id",),
    order=("species_id",),
)

RANKING_INPUTS = (TOURNAMENTS, APPEARANCES, SPECIES)

RANKING = Table(
    "ranking",
    {
        "species_id": "bigint",
        "species_name": "string",
        "type_1": "string",
        "type_2": "string",
        "greatness_metric": "decimal(20,2)",
        "gen": "int",
        "longevity": "bigint",
        "times_won_world": "bigint",
        "times_won_international": "bigint",
        "times_won_national": "bigint",
        "times_won_regional": "bigint",
        "times_won_other": "bigint",
        "img_url": "string",
    },
    key=("species_id",),
    order=("-greatness_metric", "species_id"),
)
