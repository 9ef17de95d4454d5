"""Exact reports on usage, lineups and players."""
