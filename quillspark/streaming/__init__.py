"""Micro-batch jobs: order upserts into a current-state table, payment validation and alert delivery.

Every job writes each micro-batch to a location named by its batch id and
commits it last, so a batch replayed after a restart overwrites its own
output instead of adding to it.
"""
