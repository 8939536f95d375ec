"""Declared shapes of the football tables."""

from __future__ import annotations

from tablewright.sources.spec import Reference, TableSpec, schema

COUNTRIES = TableSpec("countries", schema("id bigint, name string"), required=("id", "name"), lengths={"name": 45})
TOWNS = TableSpec("towns", schema("id bigint, name string, country_id bigint"),
                  required=("id", "name", "country_id"), lengths={"name": 45},
                  references=(Reference("country_id", "countries"),))
STADIUMS = TableSpec("stadiums", schema("id bigint, name string, capacity int, town_id bigint"),
                     required=("id", "name", "capacity", "town_id"), lengths={"name": 45},
                     references=(Reference("town_id", "towns"),))
TEAMS = TableSpec("teams", schema("id bigint, name string, established date, fan_base bigint, stadium_id bigint"),
                  required=("id", "name", "established", "fan_base", "stadium_id"), lengths={"name": 45},
                  references=(Reference("stadium_id", "stadiums"),))
SKILLS = TableSpec(
    "skills_data", schema("id bigint, dribbling int, pace int, passing int, shooting int, speed int, strength int"),
    required=("id",),
    defaults={"dribbling": 0, "pace": 0, "passing": 0, "shooting": 0, "speed": 0, "strength": 0})
COACHES = TableSpec("coaches", schema("id bigint, first_name string, last_name string, salary decimal(10,2), "
                                      "coach_level int"),
                    required=("id", "first_name", "last_name", "salary", "coach_level"),
                    lengths={"first_name": 10, "last_name": 20}, defaults={"salary": 0, "coach_level": 0})
PLAYERS = TableSpec(
    "players", schema("id bigint, first_name string, last_name string, age int, position string, "
                      "salary decimal(10,2), hire_date timestamp_ntz, skills_data_id bigint, team_id bigint"),
    required=("id", "first_name", "last_name", "age", "position", "salary", "skills_data_id"),
    lengths={"first_name": 10, "last_name": 20, "position": 1}, defaults={"age": 0, "salary": 0},
    references=(Reference("skills_data_id", "skills_data"), Reference("team_id", "teams")))
PLAYERS_COACHES = TableSpec("players_coaches", schema("player_id bigint, coach_id bigint"), key=(),
                            references=(Reference("player_id", "players"), Reference("coach_id", "coaches")),
                            bag=True)

TABLES: dict[str, TableSpec] = {s.name: s for s in (COUNTRIES, TOWNS, STADIUMS, TEAMS, SKILLS, COACHES, PLAYERS,
                                                    PLAYERS_COACHES)}
