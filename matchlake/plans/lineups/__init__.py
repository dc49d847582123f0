"""Lineup-level reports."""
