"""Football reports, lookups and bulk changes over DataFrames.

Players are aggregated per team before the team/stadium/town/country chain
is walked, so the chain joins one row per team, not one per player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import ci, ci_equals, smallest_spelling
from tablewright.operators import changes, integrity
from tablewright.operators.guards import refuse_if_any
from tablewright.operators.steps import Step, run_steps
from tablewright.football.specs import COACHES

Tables = dict[str, DataFrame]

# Task constants.
VETERAN_AGE = 45
YOUNG_AGE = 23
STRONG_MIN = 50
EXCLUDED_TEAM = "Devify"
COACH_NAME_PATTERN = "A%"


def _full_name() -> Column:
    return F.concat_ws(" ", "first_name", "last_name")


def players(t: Tables) -> DataFrame:
    """All players' first names, ages and salaries by salary descending."""
    return t["players"].orderBy(F.col("salary").desc()).select("first_name", "age", "salary")


def young_unsigned(t: Tables) -> DataFrame:
    """Players under 23 with no hire date and strength above 50, by salary then age."""
    skills = t["skills_data"].select(F.col("id").alias("skills_data_id"), "strength")
    p = (t["players"].where((F.col("age") < YOUNG_AGE) & F.col("hire_date").isNull())
         .join(skills, "skills_data_id").where(F.col("strength") > STRONG_MIN))
    return (p.orderBy("salary", "age")
            .select("id", _full_name().alias("full_name"), "age", "position", "hire_date"))


def _players_per_team(t: Tables) -> DataFrame:
    return (t["players"].where(F.col("team_id").isNotNull()).groupBy(F.col("team_id").alias("id"))
            .agg(F.count("id").alias("players"), F.sum("salary").alias("salaries"), F.sum("id").alias("id_sum")))


def team_details(t: Tables) -> DataFrame:
    """Players per (team name, founding date, fan base), 0 for empty teams; by count then fan base."""
    per_team = t["teams"].join(_players_per_team(t), "id", "left")
    grouped = per_team.groupBy(ci("name").alias("_k"), "established", "fan_base").agg(
        smallest_spelling("name").alias("team_name"),
        F.coalesce(F.sum("players"), F.lit(0)).cast("bigint").alias("players_count"))
    return (grouped.orderBy(F.col("players_count").desc(), F.col("fan_base").desc())
            .select("team_name", "established", "fan_base", "players_count"))


def fastest_by_town(t: Tables) -> DataFrame:
    """Top player speed per town name over teams other than Devify.

    Towns reach their teams through an inner join, so towns with no stadium,
    no team or only Devify drop out; a town whose teams have no player stays,
    with a NULL speed, last.
    """
    skills = t["skills_data"].select(F.col("id").alias("skills_data_id"), "speed")
    team_speed = (t["players"].where(F.col("team_id").isNotNull()).join(skills, "skills_data_id")
                  .groupBy(F.col("team_id").alias("id")).agg(F.max("speed").alias("speed")))
    teams = (t["teams"].where(~F.coalesce(ci_equals("name", EXCLUDED_TEAM), F.lit(False)))
             .join(team_speed, "id", "left").select(F.col("stadium_id").alias("id"), "speed"))
    stadiums = t["stadiums"].join(teams, "id").select(F.col("town_id").alias("id"), "speed")
    towns = t["towns"].join(stadiums, "id").groupBy(ci("name").alias("_k")).agg(
        F.max("speed").alias("max_speed"), smallest_spelling("name").alias("town_name"))
    return towns.orderBy(F.col("max_speed").desc_nulls_last(), "_k").select("max_speed", "town_name")


def country_totals(t: Tables) -> DataFrame:
    """Players and payroll per country name down the country-town-stadium-team chain.

    Countries with no player show 0 and a NULL payroll; as in the original,
    the payroll is NULL whenever the players' ids sum to 0.
    """
    per_team = t["teams"].join(_players_per_team(t), "id").select(F.col("stadium_id").alias("id"), "players",
                                                                  "salaries", "id_sum")
    per_stadium = (t["stadiums"].join(per_team, "id").groupBy(F.col("town_id").alias("id"))
                   .agg(F.sum("players").alias("players"), F.sum("salaries").alias("salaries"),
                        F.sum("id_sum").alias("id_sum")))
    per_town = (t["towns"].join(per_stadium, "id").groupBy(F.col("country_id").alias("id"))
                .agg(F.sum("players").alias("players"), F.sum("salaries").alias("salaries"),
                     F.sum("id_sum").alias("id_sum")))
    grouped = t["countries"].join(per_town, "id", "left").groupBy(ci("name").alias("_k")).agg(
        smallest_spelling("name").alias("name"),
        F.coalesce(F.sum("players"), F.lit(0)).cast("bigint").alias("total_count_of_players"),
        F.sum("salaries").alias("_salaries"), F.sum("id_sum").alias("_id_sum"))
    payroll = F.when(F.col("_id_sum") != 0, F.col("_salaries")).cast("decimal(20,2)")
    return (grouped.orderBy(F.col("total_count_of_players").desc(), "_k")
            .select("name", "total_count_of_players", payroll.alias("total_sum_of_salaries")))


def stadium_players_count(t: Tables, stadium_name: str) -> DataFrame:
    """Exactly one row: players of teams based at stadiums of that name; 0 if none."""
    stadiums = t["stadiums"].where(ci_equals("name", stadium_name)).select(F.col("id").alias("stadium_id"))
    teams = t["teams"].join(stadiums, "stadium_id", "left_semi").select(F.col("id").alias("team_id"))
    return t["players"].join(teams, "team_id", "left_semi").agg(F.count("id").cast("int").alias("count"))


def find_playmaker(t: Tables, min_dribble_points: int, team_name: str) -> DataFrame:
    """The fastest player of teams matching the name pattern with dribbling above the minimum and
    speed above the mean speed of all skills rows (the mean narrowed to float).

    Ties on speed go to the smaller player id.
    """
    mean_speed = t["skills_data"].agg(F.avg("speed").cast("float").alias("m")).scalar()
    skills = t["skills_data"].select(F.col("id").alias("skills_data_id"), "dribbling", "speed")
    teams = t["teams"].where(F.col("name").ilike(team_name)).select(F.col("id").alias("team_id"),
                                                                     F.col("name").alias("team_name"))
    p = (t["players"].join(skills, "skills_data_id").join(teams, "team_id")
         .where((F.col("dribbling") > min_dribble_points) & (F.col("speed") > mean_speed)))
    return (p.orderBy(F.col("speed").desc(), F.col("id").asc()).limit(1)
            .select(_full_name().alias("full_name"), "age", "salary", "dribbling", "speed", "team_name"))


def veteran() -> Column:
    return F.col("age") >= VETERAN_AGE


def insert_coaches(t: Tables) -> DataFrame:
    """Add players aged 45+ as coaches: same names, twice the salary, level = first-name length."""
    new = t["players"].where(veteran()).select(
        F.col("id").alias("_src"), "first_name", "last_name", (F.col("salary") * 2).alias("salary"),
        F.char_length("first_name").alias("coach_level"))
    refuse_if_any(integrity.text_lengths(new, "coaches", COACHES.lengths, id_col="_src"),
                  "coach insert breaks a length limit")
    refuse_if_any(new.where(F.col("salary").isNull()), "coach insert leaves a salary empty")
    refuse_if_any(new.where(F.col("salary").try_cast("decimal(10,2)").isNull()),
                  "coach insert overflows the salary type")
    numbered = changes.assign_ids(new.withColumn("id", F.lit(None).cast("bigint")), ["_src"],
                                  changes.next_id_start(t["coaches"]))
    return changes.insert_rows(t["coaches"], numbered.drop("_src"))


def coached_a_names(t: Tables) -> DataFrame:
    """Coaches named A... with at least one link to a (non-null) player."""
    links = t["players_coaches"].where(F.col("player_id").isNotNull()).select(F.col("coach_id").alias("id"))
    return t["coaches"].where(F.col("first_name").ilike(COACH_NAME_PATTERN)).join(links, "id", "left_semi")


def update_coach_level(t: Tables) -> DataFrame:
    """Add 1 to the level of coaches named A... who coach at least one player."""
    return changes.update_matched(t["coaches"], coached_a_names(t).select("id"), "id",
                                  {"coach_level": F.col("coach_level") + 1})


def delete_players(t: Tables) -> DataFrame:
    """Remove players aged 45+; the whole delete is refused if a coach link still names one."""
    leaving = t["players"].where(veteran())
    refuse_if_any(integrity.delete_restrict(leaving, t["players_coaches"], "player_id"),
                  "a coach link still references a player to delete")
    return changes.delete_where(t["players"], veteran())


def apply_changes(spark: SparkSession, t: Tables, out_root: str) -> DataFrame:
    """Copy veterans as coaches, raise A-named coaches' levels, delete veterans; publish together."""
    steps = [
        Step("coaches", "insert", insert_coaches),
        Step("coaches", "update", update_coach_level, coached_a_names),
        Step("players", "delete", delete_players),
    ]

    def audits(final: Tables):
        return [(integrity.reference_violations(final["players_coaches"], "players_coaches", "player_id",
                                                final["players"]), "a coach link would lose its player")]
    return run_steps(spark, t, steps, out_root, audits)
