"""Batch jobs. Each reads its inputs, applies operators and publishes tables to a store."""
