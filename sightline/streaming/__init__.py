"""Incremental loading: streaming clean-up of watch events and upserts of
orders, follow actions and viewings into batch-partitioned state tables."""
