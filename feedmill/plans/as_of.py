"""Default as-of timestamp for the built-in jobs.

It is fixed to make reruns reproducible. The operators and the CLI, including ``run``, use the
run's start time instead.
"""

from datetime import datetime, timezone

AS_OF = datetime(2024, 6, 1, tzinfo=timezone.utc)
