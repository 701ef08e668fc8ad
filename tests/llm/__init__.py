"""Tests for the corpus operators. All texts, URLs and credentials are synthetic."""
