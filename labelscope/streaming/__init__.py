"""Structured Streaming versions of the intake, counting and scoring jobs.

Each ``start_*`` function takes a streaming DataFrame (see ``sources``) and
output and checkpoint folders, starts the query (or queries) and returns
them; ``run_until_done`` waits for a batch-style run to finish. Every query
keeps its progress in its checkpoint folder, so stopping and starting it
again with the same folders resumes without losing or repeating rows.
"""
