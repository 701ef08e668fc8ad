"""Lightweight models for imputing missing master data and flagging anomalous rules."""
