"""Batch jobs: each reads its inputs and commits tables to a store."""
