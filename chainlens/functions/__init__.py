"""Column expressions shared by the jobs, plus the EIP-55 checksum helper."""
