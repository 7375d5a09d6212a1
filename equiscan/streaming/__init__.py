"""Structured Streaming forms of the two recurring loads: intraday bars and index bars."""
