"""Readers for the input tables: station readings, the station register and
the archived raw feed files."""
