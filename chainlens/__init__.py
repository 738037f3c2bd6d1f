"""chainlens: Spark jobs for a store contract's on-chain sales data.

The package turns archived event logs, contract calls, indexer poll records and
scraped metric samples into deduplicated purchase tables, exact sales reports,
store accounting ledgers and pipeline-health series. Every job is a DataFrame
plan; Python code on executors is limited to the EIP-55 checksum helper.
"""

__version__ = "0.1.0"
