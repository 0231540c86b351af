"""Structured Streaming jobs: each micro-batch is processed with
``foreachBatch`` and written under its batch id, so a replayed batch after a
restart overwrites exactly what it wrote before, and the checkpoint resumes
from the last committed batch."""
