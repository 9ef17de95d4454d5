"""Registry of the jobs exposed by the CLI. Each takes a SparkSession and a source directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from topcut.analytics import calendar, identities, lineups, players, teammates, usage
from topcut.ingest import history, pages
from topcut.models import (
    archetypes,
    communities,
    completion,
    contributions,
    eras,
    forecasts,
    nearest_winner,
    ratings,
    sketches,
    substitutes,
    uncertainty,
)
from topcut.plans import loads, merges
from topcut.quality import constraints, crawl, impact, teams, tournaments
from topcut.ranking import greatness, incremental, leaderboards, names, variants
from topcut.streaming import live_ranking, page_changes, page_ingest, readings

_JOBS = (
    loads.import_page_files,
    loads.ingest_catalog,
    loads.load_tournaments,
    loads.load_appearances,
    merges.upsert_tournaments,
    merges.replace_event_results,
    merges.append_appearances,
    merges.merge_catalog,
    pages.page_scan,
    pages.html_table_cells,
    pages.html_element_text,
    pages.html_link_lists,
    history.tournament_versions,
    history.standings_corrections,
    greatness.greatness_ranking,
    greatness.ranking_documented_rules,
    greatness.species_titles,
    incremental.incremental_ranking,
    incremental.ranking_changes,
    names.affix_join,
    names.name_scores,
    names.appearance_counts_sorted,
    names.score_breakdown,
    variants.ranking_merged_forms,
    variants.weight_sensitivity,
    variants.ranking_history,
    leaderboards.era_leaderboards,
    leaderboards.type_gen_era_cube,
    leaderboards.player_ranking,
    leaderboards.country_medal_table,
    constraints.check_primary_keys,
    constraints.check_domains,
    crawl.crawl_gaps,
    crawl.page_rejects,
    crawl.catalog_losses,
    tournaments.reconcile_tournaments,
    tournaments.duplicate_tournaments,
    teams.unmatched_name_suggestions,
    teams.team_audit,
    impact.points_audit,
    impact.ranking_after_repairs,
    calendar.tournament_calendar,
    usage.usage_by_era,
    usage.monthly_usage_trend,
    teammates.teammate_pairs,
    teammates.frequent_cores,
    teammates.approx_heavy_trios,
    teammates.teammate_centrality,
    teammates.finals_matchups,
    lineups.popular_lineups,
    lineups.lineup_families,
    players.player_careers,
    players.player_rolling_points,
    players.player_rivalries,
    players.player_retention,
    identities.player_spellings,
    identities.resolve_player_identities,
    ratings.player_strength,
    ratings.player_yearly_rating,
    communities.player_communities,
    sketches.approx_distinct_players,
    sketches.approx_finish_quantiles,
    nearest_winner.approx_nearest_winner,
    uncertainty.ranking_uncertainty,
    forecasts.top_cut_forecast,
    forecasts.attendance_forecast,
    eras.infer_missing_era,
    archetypes.team_archetypes,
    completion.team_completion,
    substitutes.member_substitutes,
    contributions.member_impact,
    page_ingest.stream_page_ingest,
    page_changes.stream_page_changes,
    live_ranking.stream_ranking,
    readings.stream_upsert_tournaments,
    readings.stream_new_appearances,
    readings.stream_standings_join,
    readings.stream_usage_windows,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
