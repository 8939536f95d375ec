"""Football scouting: countries, towns, stadiums, teams, players, their skills and coaches."""
