"""Structured Streaming jobs fed by arriving ledger extract files.

Both jobs de-duplicate voucher lines by ``voucher_id`` in the state store, keep their
progress in a checkpoint (offsets, state, and for file sinks the commit log), and can be
stopped and restarted at any point without losing or doubling rows.
"""
