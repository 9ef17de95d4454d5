"""Scoring rules: tournament tiers, placement types, weights, points and generations."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, lower, when

# Tiers from highest to lowest. All but the last are also keywords matched in tournament names;
# "international" must come before "national", which is a substring of it.
TIERS = ("world", "international", "national", "regional", "special", "other")

# Placement types from best to worst.
PLACEMENT_TYPES = ("winner", "runner-up", "top8", "other")

# Standard tier weights (unlisted tiers default to 1) and points per placement type.
TIER_WEIGHTS = {"world": 5, "international": 3, "national": 2}
PLACEMENT_POINTS = {"winner": 7, "runner-up": 4, "top8": 1}

# Weights from the documented rules. The published ranking has never used them.
DOCUMENTED_TIER_WEIGHTS = {"world": 5, "international": 4, "national": 3, "regional": 2}

# The worst placement that still earns points.
TOP_CUT = 8

# The highest species id in each of the first eight generations.
GENERATION_MAX_IDS = (151, 251, 386, 493, 649, 721, 809, 905)

# Maps each win column in the ranking to the tiers it is named after.
WIN_COLUMNS = {
    "times_won_world": ("world",),
    "times_won_international": ("international",),
    "times_won_national": ("national",),
    "times_won_regional": ("regional",),
    "times_won_other": ("special", "other"),
}


@dataclass(frozen=True)
class Scoring:
    """Scoring configuration. A result earns its tier weight times its placement points.

    The weight defaults to 1 for unlisted tiers and results without a tournament. Weights and points
    are integers, so sums are exact in any order. The published ranking has always swapped
    `times_won_international` and `times_won_national`; set `swap_win_labels=False` to correct this.
    """

    weights: Mapping[str, int] = field(default_factory=TIER_WEIGHTS.copy)
    points: Mapping[str, int] = field(default_factory=PLACEMENT_POINTS.copy)
    swap_win_labels: bool = True

    def __post_init__(self) -> None:
        for mapping, labels in (
            (self.weights, TIERS),
            (self.points, PLACEMENT_TYPES[:-1]),
        ):
            for label, value in mapping.items():
                if label not in labels:
                    raise ValueError(
                        f"unknown label {label!r}; expected one of {labels}"
                    )
                if type(value) is not int or value < 0:
                    raise ValueError(
                        f"{label!r} needs a whole number of 0 or more, not {value!r}"
                    )

    def weight(self) -> Column:
        """Return the weight for the `tier` column."""
        return _map_label_to_value(col("tier"), self.weights, default=1)

    def placement_points(self) -> Column:
        """Return the points for the `placement_type` column."""
        return _map_label_to_value(col("placement_type"), self.points, default=0)

    def earnings(self) -> Column:
        """Return weight times points. Requires the `tier` and `placement_type` columns."""
        return self.weight().cast("bigint") * self.placement_points()

    def win_columns(self) -> dict[str, tuple[str, ...]]:
        """Map each win column to the tiers whose wins it counts."""
        if not self.swap_win_labels:
            return WIN_COLUMNS
        return WIN_COLUMNS | {
            "times_won_international": ("national",),
            "times_won_national": ("international",),
        }


STANDARD_SCORING = Scoring()
DOCUMENTED_SCORING = Scoring(weights=DOCUMENTED_TIER_WEIGHTS, swap_win_labels=False)


def _map_label_to_value(
    label: Column, mapping: Mapping[str, int], default: int
) -> Column:
    return coalesce(
        *(when(label == key, n) for key, n in mapping.items()), lit(default)
    )


def classify_tier(event_name: Column) -> Column:
    """Return the highest tier found in the event name (case-insensitive), or "other" if none."""
    lower_name = lower(event_name)
    return coalesce(
        *(when(lower_name.contains(t), t) for t in TIERS[:-1]), lit(TIERS[-1])
    )


def classify_placement(placement: Column) -> Column:
    """Return the placement type. Zero and negative placements are classified as "top8"."""
    return (
        when(placement == 1, "winner")
        .when(placement == 2, "runner-up")
        .when(placement <= TOP_CUT, "top8")
        .otherwise("other")
    )


def made_top_cut() -> Column:
    """Return whether the `placement` column is within the top cut and so earns points."""
    return col("placement") <= TOP_CUT


def get_generation(species_id: Column) -> Column:
    """Return the generation (1 to 9) in which a species was introduced."""
    return sum(
        ((species_id > max_id).cast("int") for max_id in GENERATION_MAX_IDS), lit(1)
    )


def get_label_rank(label: Column, labels: tuple[str, ...]) -> Column:
    """Return the label's 1-based position in `labels` as a sort key, preserving nulls."""
    return array_position(lit(list(labels)), label)


def compute_score_tenths(earnings: Column, longevity: Column) -> Column:
    """Return earnings plus a 10% bonus per era, in integer tenths of a point."""
    return earnings * (10 + longevity)


def score_from_tenths(tenths: Column) -> Column:
    """Convert integer tenths to the decimal score used in output tables."""
    return (tenths.cast("decimal(19,0)") / 10).cast("decimal(20,2)")
