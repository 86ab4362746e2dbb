"""Column expressions and the per-record helpers used inside Arrow batches."""
