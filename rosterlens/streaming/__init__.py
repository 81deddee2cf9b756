"""Structured Streaming jobs.

Each job reads landed files as a stream with a checkpoint folder for its
progress. Output goes through ``foreachBatch`` into a folder per batch id,
written in overwrite mode: a batch replayed after a crash rewrites the same
folder, so every row lands exactly once however often the job is stopped and
restarted.
"""
