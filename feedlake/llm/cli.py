"""Command-line interface for the corpus jobs: `python -m feedlake.llm JOB --data FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from feedlake.llm import jobs
from feedlake.plans.catalog import Job
from feedlake.session import get_session

_JOBS = (
    jobs.toxicity_scores,
    jobs.quality_verdicts,
    jobs.predicted_languages,
    jobs.url_verdicts,
    jobs.exact_duplicate_groups,
    jobs.deduplicated_lines,
    jobs.near_duplicate_components,
    jobs.formatted_chats,
    jobs.source_mix,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None, job: Job | None = None) -> None:
    """Run `job`, or the job named in the arguments if it is None, and write the result as Parquet."""
    jobs_by_name = {job_fn.__name__: job_fn for job_fn in _JOBS}
    parser = argparse.ArgumentParser(description=job and job.__doc__)
    if job is None:
        parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data", required=True, help="folder with the tables as NAME.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder to write the result to, as Parquet"
    )
    args = parser.parse_args(argv)
    (job or jobs_by_name[args.job])(get_session(), args.data).write.parquet(args.output)
