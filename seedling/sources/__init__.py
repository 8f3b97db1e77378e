"""Readers and writers: source tables, snapshot lines, feature tables, bundles, fact documents."""
