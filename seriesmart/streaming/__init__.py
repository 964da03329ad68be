"""Structured Streaming jobs. Each micro-batch is merged idempotently, so a batch
replayed after a restart changes nothing and progress lives in the checkpoint."""
