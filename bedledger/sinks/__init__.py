"""Sinks with atomic commits, so that readers never see a partial refresh."""
