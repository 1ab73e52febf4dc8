"""Readers and writers for the snapshot history, landing zone and keyed tables."""
