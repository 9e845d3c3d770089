"""Command-line interface for the text jobs: `python -m casalens.llm JOB --source FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from casalens.cli import jobs
from casalens.session import build_session
from casalens.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run a text job and write its result to a table named after the job."""
    available_jobs = jobs(["llm"])
    parser = argparse.ArgumentParser(
        prog="casalens.llm", description="Prepare text for language-model training."
    )
    parser.add_argument("job", choices=available_jobs)
    parser.add_argument("--source", required=True, help="folder with the input tables")
    parser.add_argument("--output", required=True, help="folder for the result")
    options = parser.parse_args(argv)
    spark = build_session()
    Store(spark, options.output).write(
        options.job, available_jobs[options.job](spark, options.source)
    )


if __name__ == "__main__":
    main()
