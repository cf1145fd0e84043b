"""Structured Streaming jobs that incrementally update the results of the batch jobs.

No job uses a watermark, because corrections can arrive years late and must still be applied. State
is therefore kept in the output tables rather than in the executors' state store.
"""
