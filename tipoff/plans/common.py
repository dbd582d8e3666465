"""Shared building blocks of the jobs: the current tables every query starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import games, ratings, stats
from tipoff.operators.lineups import extract_lineups, mark_lineups, rank_lineup_slots
from tipoff.sources.sinks import store_table
from tipoff.sources.tables import Tables


class League:
    """Lazy, current views of one data root's raw tables.

    Every method returns a new lazy plan; nothing is computed until an action
    runs, so a job only pays for the pieces it uses. ``fetched_before`` gives
    the tables as they stood at that instant.
    """

    def __init__(self, spark: SparkSession, root: str, fetched_before: str | None = None):
        self.spark = spark
        self.root = root
        self.raw = Tables(spark, root, fetched_before)
        self._stored: DataFrame | None = None

    def team_games(self, named: bool = False) -> DataFrame:
        """Latest fetch per (game_id, team_id); ``named`` maps schedule aliases."""
        return games.team_games(self.raw.schedule, self.raw.team_aliases if named else None)

    def lines(self, columns=stats.LINE_COLUMNS) -> DataFrame:
        """Latest fetch per (game_id, team_id, player_id), with seconds;
        ``columns`` limits what is carried and read."""
        return stats.current_lines(self.raw.boxscores, columns)

    def played(self, names: bool = True) -> DataFrame:
        """Current, dated lines of players who played; without ``names``, player names may be left out."""
        columns = [c for c in stats.FORM_COLUMNS if names or c != "player_name"]
        return self._stored or stats.played_lines(self.raw.boxscores, self.team_games(), columns)

    def store_played(self) -> League:
        """Work out the played lines once, for jobs that need them for form, names and ratings.

        Lineups are marked while the lines of a team game are still together.
        """
        if self._stored is None:
            lines = mark_lineups(self.played()).drop("min", "malformed", "fetched_at")
            self._stored = store_table(lines, "played_lines")
        return self

    def form(self) -> DataFrame:
        """Played lines with night-before season form (prior seconds, per-48 rates)."""
        return stats.with_prior_form(self.played())

    def slots(self, sub_by: str = "game", ratings: DataFrame | None = None) -> DataFrame:
        """Lineup players of each team game with their slot, form and, if given, ``ratings``.

        A substitute chosen by seconds in the game is known before the form is,
        so only lineup players' sums go back to their game. ``ratings`` has one
        row per league, season and player, and is joined on the way there. Rows
        are dealt out by game, as pairing the two teams needs them.
        """
        lines = self.played(names=False)
        if sub_by == "game":
            marked = lines if self._stored else mark_lineups(lines)
            found = stats.with_prior_sums(marked).where("_in_lineup")
        else:
            found = stats.with_prior_sums(lines)
        if ratings is not None:
            found = found.join(ratings, ["league_id", "season", "player_id"], "left")
        found = found.repartition("game_id")
        return stats.with_rates(rank_lineup_slots(found if sub_by == "game" else extract_lineups(found, sub_by)))

    def crosswalk(self) -> DataFrame:
        return stats.player_crosswalk(self.played())

    def targets(self) -> DataFrame:
        return ratings.target_seasons(self.crosswalk())

    def snapshot(self, mode: str = "any") -> DataFrame:
        """Prior rating per (league, target season, rating player).

        ``mode='any'`` takes the last row in file order from another season;
        ``mode='prior'`` only rows from earlier seasons.
        """
        if mode == "prior":
            return ratings.select_rating_snapshot_prior(self.raw.ratings, self.targets())
        return ratings.select_rating_snapshot(self.raw.ratings, self.targets())

    def imputed(self, mode: str = "any") -> DataFrame:
        return ratings.impute_missing_ratings(self.raw.ratings, self.crosswalk(), self.snapshot(mode))
