"""Command-line interface: `python -m griya list` and `python -m griya run <job> --data <folder>`."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from griya.jobs import get_job_registry
from griya.rules import Rules
from griya.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """List the available jobs or run one of them. `jobs` defaults to the house ad job registry."""
    jobs = jobs or get_job_registry()
    parser = argparse.ArgumentParser(
        prog="griya", description="Spark jobs over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show what each job does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--out", help="folder for the tables that the job maintains"
    )
    run_parser.add_argument(
        "--rules", type=Path, help="JSON file with the rules to override"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another parameter of the job",
    )
    run_parser.add_argument(
        "--result",
        help="write the returned rows here as Parquet instead of showing the first few",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return

    job_kwargs = {
        name: _parse_json_or_string(text)
        for name, _, text in (setting.partition("=") for setting in args.set)
    }
    if args.out:
        job_kwargs["out_dir"] = args.out
    if args.rules:
        job_kwargs["rules"] = Rules(
            **json.loads(args.rules.read_text(encoding="utf-8"))
        )
    if unknown_params := sorted(
        job_kwargs.keys() - inspect.signature(jobs[args.job]).parameters.keys()
    ):
        parser.error(f"{args.job} does not take {', '.join(unknown_params)}")

    result_df = jobs[args.job](build_session(), args.data, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def _parse_json_or_string(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


if __name__ == "__main__":
    main()
