"""Readers: project tables, landed CSV lines, JSON envelopes and topic captures."""
