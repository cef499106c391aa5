"""The analysis: the ten datasets, reports, data-quality reports, the model
refresh and the runnable jobs (one per query, taking a session and a folder)."""
