"""Readers and writers: input tables, response bodies, CSV snapshots, JSON bundles and stored tables."""
