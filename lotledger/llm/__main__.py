"""Run one job on a corpus and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from lotledger.llm import jobs
from lotledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(jobs, inspect.isfunction)
    jobs_by_name = {
        name: job
        for name, job in functions
        if inspect.getfullargspec(job).args == ["spark", "source"]
    }
    parser = argparse.ArgumentParser(
        prog="python -m lotledger.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("corpus", help="folder of the corpus's Parquet tables")
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args(argv)
    jobs_by_name[arguments.job](build_session(), arguments.corpus).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
