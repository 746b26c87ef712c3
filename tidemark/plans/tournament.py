"""Tournament reports over a football-tournament schema.

Inputs are held in a ``Tournament`` record of DataFrames:

- ``match_mast``: match_no, play_stage, play_date, results, decided_by,
  goal_score, venue_id, referee_id, stop1_sec
- ``match_details``: match_no, team_id, win_lose, decided_by, goal_score, player_gk
- ``player_mast``: player_id, team_id, jersey_no, player_name, posi_to_play, playing_club
- ``player_in_out``: match_no, team_id, player_id, in_out, play_half, play_schedule
- ``player_booked``: match_no, team_id, player_id, play_half, play_schedule
- ``goal_details``: goal_id, match_no, player_id, team_id
- ``penalty_shootout``: kick_id, match_no, team_id, player_id, score_goal, kick_no
- ``match_captain``: match_no, team_id, player_captain
- ``soccer_country``: country_id, country_name
- ``soccer_venue``: venue_id, venue_name
- ``playing_position``: position_id, position_desc
- ``referee_mast``: referee_id, referee_name, country_id
- ``asst_referee_mast``: ass_ref_id, ass_ref_name, country_id

Codes: decided_by N (normal play) or P (penalties); results WIN; win_lose W
or L; play_stage G (group); play_schedule NT (normal time) or ST
(stoppage); in_out I (in) or O (out); positions GK, DF, MF, FD. Ties in
"top" queries are broken by a total order so results are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.relational import rows_tied_at_top
from tidemark.sources.tables import read_table


@dataclass
class Tournament:
    match_mast: DataFrame
    match_details: DataFrame
    player_mast: DataFrame
    player_in_out: DataFrame
    player_booked: DataFrame
    goal_details: DataFrame
    penalty_shootout: DataFrame
    match_captain: DataFrame
    soccer_country: DataFrame
    soccer_venue: DataFrame
    playing_position: DataFrame
    referee_mast: DataFrame
    asst_referee_mast: DataFrame


def first_match_date(t: Tournament) -> DataFrame:
    return t.match_mast.agg(F.min("play_date").alias("first_match_date"))


def shootout_wins(t: Tournament) -> DataFrame:
    return t.match_mast.where((F.col("decided_by") == "P") & (F.col("results") == "WIN"))


def no_stoppage_matches(t: Tournament) -> DataFrame:
    return t.match_mast.where(F.col("stop1_sec") == 0).select("match_no", "play_date",
                                                               "goal_score")


def substitutions_by_stage(t: Tournament) -> DataFrame:
    """In and out rows per stage, each counting as half a substitution."""
    return (t.player_in_out.join(t.match_mast.select("match_no", "play_stage"), "match_no")
             .groupBy("play_stage").agg((F.count(F.lit(1)) / F.lit(2.0)).alias("substitutions")))


def stoppage_bookings(t: Tournament) -> DataFrame:
    return t.player_booked.where(F.col("play_schedule") == "ST").agg(
        F.count(F.lit(1)).alias("bookings"))


def one_goal_wins(t: Tournament) -> DataFrame:
    """Matches won by exactly one goal in normal play.

    The two sides of a match meet in one aggregate, so the table is read once.
    """
    sides = (t.match_details.where(F.col("match_no").isNotNull()).groupBy("match_no")
              .agg(F.collect_list(F.struct("team_id", "win_lose", "decided_by", "goal_score"))
                    .alias("sides")))
    winners = F.filter("sides", lambda w: (w["win_lose"] == "W") & (w["decided_by"] == "N"))
    by_one = F.transform(winners, lambda w: F.size(F.filter(
        "sides", lambda o: (o["team_id"] != w["team_id"]) & (w["goal_score"] - o["goal_score"] == 1))))
    wins = F.aggregate(by_one, F.lit(0), lambda total, n: total + n)
    return sides.agg(F.coalesce(F.sum(wins), F.lit(0).cast("long")).alias("matches"))


def shootout_venues(t: Tournament) -> DataFrame:
    return (t.match_mast.where(F.col("decided_by") == "P").select("venue_id")
             .join(t.soccer_venue, "venue_id").select("venue_name").distinct())


def longest_shootout_teams(t: Tournament) -> DataFrame:
    """Both teams of the match with the highest kick number (lowest match_no on ties)."""
    top = (t.penalty_shootout.groupBy("match_no").agg(F.max("kick_no").alias("kicks"))
            .orderBy(F.col("kicks").desc(), F.col("match_no").asc()).limit(1))
    return (t.match_details.join(top, "match_no")
             .join(t.soccer_country, F.col("team_id") == F.col("country_id"))
             .select("match_no", "kicks", "country_name"))


def _country_id(t: Tournament, country: str) -> DataFrame:
    return t.soccer_country.where(F.col("country_name") == F.lit(country)).select(
        F.col("country_id").alias("team_id"))


def group_stage_keepers(t: Tournament, country: str) -> DataFrame:
    group = t.match_mast.where(F.col("play_stage") == "G").select("match_no")
    keepers = (t.match_details.join(group, "match_no", "left_semi")
               .join(_country_id(t, country), "team_id", "left_semi")
               .select(F.col("player_gk").alias("player_id"), "team_id"))
    return (keepers.join(t.player_mast, ["player_id", "team_id"])
                   .select("player_name", "jersey_no").distinct())


def club_players(t: Tournament, country: str, club_prefix: str) -> DataFrame:
    return (t.player_mast.join(_country_id(t, country), "team_id", "left_semi")
             .where(F.col("playing_club").startswith(club_prefix))
             .select("player_name", "jersey_no", "playing_club"))


def keepers_who_played(t: Tournament, country: str) -> DataFrame:
    kept = t.match_details.select(F.col("player_gk").alias("player_id"), "team_id")
    return (t.player_mast.join(_country_id(t, country), "team_id", "left_semi")
             .join(kept, ["player_id", "team_id"], "left_semi")
             .select("player_name", "jersey_no", "playing_club"))


def goals_by_position(t: Tournament) -> DataFrame:
    g = (t.goal_details.join(t.player_mast.select("player_id", "posi_to_play"), "player_id")
          .join(t.soccer_country, F.col("team_id") == F.col("country_id"))
          .join(t.playing_position, F.col("posi_to_play") == F.col("position_id")))
    return (g.groupBy("country_name", "position_desc").agg(F.count(F.lit(1)).alias("goals"))
             .orderBy("country_name", "position_desc"))


def scoring_defenders(t: Tournament) -> DataFrame:
    return (t.player_mast.where(F.col("posi_to_play") == "DF")
             .join(t.goal_details.select("player_id"), "player_id", "left_semi")
             .select("player_name", "jersey_no", "team_id").orderBy("player_name", "player_id"))


def bookings_by_referee(t: Tournament, count_unmatched: bool = False) -> DataFrame:
    """Bookings per referee, counting booking rows; a referee without
    bookings has 0 (``count_unmatched`` counts 1 for each match without any, and
    for a referee without matches, as a row count would give)."""
    missing = F.lit(int(count_unmatched)).cast("long")
    per_match = t.player_booked.groupBy("match_no").agg(F.count(F.lit(1)).alias("_n"))
    counts = (t.match_mast.select("match_no", "referee_id").join(per_match, "match_no", "left")
               .groupBy("referee_id").agg(F.sum(F.coalesce("_n", missing)).alias("_n")))
    return (t.referee_mast.select("referee_id", "referee_name").join(counts, "referee_id", "left")
             .groupBy("referee_id", "referee_name")
             .agg(F.sum(F.coalesce("_n", missing)).alias("bookings"))
             .orderBy(F.col("bookings").desc(), F.col("referee_id")))


def top_booking_referees(t: Tournament) -> DataFrame:
    """Every referee tied for the most bookings."""
    return rows_tied_at_top(bookings_by_referee(t), "bookings")


def referee_venue_matches(t: Tournament) -> DataFrame:
    """Matches per referee and venue name, counted by id before the names are attached."""
    counts = t.match_mast.groupBy("referee_id", "venue_id").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(t.referee_mast.select("referee_id", "referee_name"), "referee_id")
                  .join(t.soccer_venue, "venue_id")
                  .groupBy("referee_name", "venue_name").agg(F.sum("_n").alias("matches")))


def top_assistant_country(t: Tournament) -> DataFrame:
    return (t.asst_referee_mast.join(t.soccer_country, "country_id")
             .groupBy("country_name").agg(F.count(F.lit(1)).alias("assistants"))
             .orderBy(F.col("assistants").desc(), F.col("country_name")).limit(1))


def most_carded_match(t: Tournament) -> DataFrame:
    return (t.player_booked.groupBy("match_no").agg(F.count(F.lit(1)).alias("bookings"))
             .orderBy(F.col("bookings").desc(), F.col("match_no")).limit(1))


def keeper_captains(t: Tournament) -> DataFrame:
    keepers = t.player_mast.where(F.col("posi_to_play") == "GK").select("player_id")
    captains = t.match_captain.select(F.col("player_captain").alias("player_id")).distinct()
    return captains.join(keepers, "player_id", "left_semi").agg(
        F.count(F.lit(1)).alias("keeper_captains"))


def first_half_substitutes(t: Tournament) -> DataFrame:
    subs = t.player_in_out.where((F.col("in_out") == "I") & (F.col("play_half") == 1)
                                 & (F.col("play_schedule") == "NT"))
    return (subs.join(t.player_mast.select("player_id", "player_name", "jersey_no"), "player_id")
                .select("match_no", "team_id", "player_name", "jersey_no"))


def match_sheets(records: DataFrame) -> DataFrame:
    """One row per match from the mixed ``records`` of tournaments: venue, referee, sides, score and counts.

    All records of a match meet once, whatever their type; names are looked up afterwards.
    """
    kind = F.col("record_type")
    counted = ["match_details", "player_booked", "player_in_out", "penalty_shootout"]
    events = records.where(kind.isin("match_mast", *counted)).select(
        F.when(kind == "match_mast", F.col("record_id")).otherwise(F.col("match_no")).alias("match_no"),
        "record_type", "record_id", "play_stage", "play_date", "decided_by", "venue_id", "referee_id", "team_id",
        "goal_score", "win_lose", "in_out").where(F.col("match_no").isNotNull())
    sides_first = Window.partitionBy("match_no").orderBy(kind != "match_details", "record_id")
    events = events.withColumn("side", F.row_number().over(sides_first))

    def of_mast(name: str) -> Column:
        return F.max(F.when(kind == "match_mast", F.col(name))).alias(name)

    def of_side(name: str, side: int) -> Column:
        return F.max(F.when((kind == "match_details") & (F.col("side") == side), F.col(name))).alias(f"{name}_{side}")

    sheets = events.groupBy("match_no").agg(
        F.count_if(kind == "match_mast").alias("known"),
        *[of_mast(c) for c in ("play_stage", "play_date", "decided_by", "venue_id", "referee_id")],
        *[of_side(c, side) for side in (1, 2) for c in ("team_id", "goal_score", "win_lose")],
        F.count_if(kind == "player_booked").alias("bookings"),
        F.count_if((kind == "player_in_out") & (F.col("in_out") == "I")).alias("substitutions"),
        F.count_if(kind == "penalty_shootout").alias("shootout_kicks")).where("known > 0")
    for column, record_type, name in (("venue_id", "soccer_venue", "venue_name"),
                                      ("referee_id", "referee_mast", "referee_name"),
                                      ("team_id_1", "soccer_country", "team_1"), ("team_id_2", "soccer_country", "team_2")):
        names = records.where(kind == record_type).select(F.col("record_id").alias(column), F.col("name").alias(name))
        sheets = sheets.join(names, column, "left")
    winner = F.when(F.col("win_lose_1") == "W", F.col("team_1")).when(F.col("win_lose_2") == "W", F.col("team_2"))
    return sheets.select("match_no", "play_stage", "play_date", "decided_by", "venue_name", "referee_name", "team_1",
                         "team_2", F.col("goal_score_1").alias("goals_1"), F.col("goal_score_2").alias("goals_2"),
                         winner.alias("winner"), "bookings", "substitutions", "shootout_kicks")


def tournament_match_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The sheet of every tournament match."""
    return match_sheets(read_table(spark, root, "tournament_records"))
