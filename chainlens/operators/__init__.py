"""DataFrame-to-DataFrame operators: decoding, sales, ledger, polls and metrics."""
