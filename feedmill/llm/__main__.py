"""CLI entry point for the text processing jobs: ``python -m feedmill.llm run | jobs``."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from feedmill.cli import run_jobs
from feedmill.llm import jobs

JOBS = (
    jobs.extract_page_articles,
    jobs.search_embeddings,
    jobs.group_similar_documents,
    jobs.byte_pair_round_trip,
    jobs.pack_training_sequences,
    jobs.report_personal_data,
    jobs.score_with_language_model,
    jobs.vote_on_quality,
    jobs.shard_documents,
    jobs.grade_quality,
)


def main(argv: Sequence[str] | None = None) -> int:
    return run_jobs("feedmill.llm", {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    sys.exit(main())
