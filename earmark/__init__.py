"""earmark: listening analytics on Spark.

Turns landed music-service pages and append-only raw play and audio-feature
logs into typed staging tables, enriched plays, artist/track/daily/session
marts, Type 2 history, data-quality reports and listener reports.

Every operator is a DataFrame-to-DataFrame function built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes down the work and
executors run it in parallel. I/O lives in :mod:`earmark.sources`, the jobs
that read whole tables in :mod:`earmark.plans`, and incremental forms in
:mod:`earmark.streaming`.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
