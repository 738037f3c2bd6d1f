"""Readers for the archived chain data, contract calls, polls and samples."""
