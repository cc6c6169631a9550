"""Readers and writers for the input tables, the exchange formats and the stored outputs."""
