"""Readers and writers for snapshots, the review store, landed responses, CSV exports and scratch space."""
