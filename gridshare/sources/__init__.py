"""Readers of the league tables and of landed feed responses."""
