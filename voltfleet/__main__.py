"""Run one named job over a table folder: ``python -m voltfleet JOB ROOT [--out PATH] [--show N] [--progress FOLDER]``.

``JOB`` is a job name such as ``energy_and_rte`` or ``daily_fleet_report`` (see ``--list``).
With ``--out`` the result is written as Parquet to a path that must not exist yet; otherwise
its first rows are printed. ``--progress`` names the folder in which a ``stream_`` job goes on from
where its last run stopped. The session comes from ``spark-submit`` settings when present, else a local one is built.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from voltfleet.plans import jobs
from voltfleet.session import build_session


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="voltfleet", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--progress", help="folder with the progress and results of a stream job")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; use --list")
    if args.progress and not args.job.startswith("stream_"):
        parser.error("--progress is for stream_ jobs")
    active = SparkSession.getActiveSession()
    spark = active if active is not None else build_session()
    result = getattr(jobs, f"{args.job}_job")(spark, args.root, **({"progress": args.progress} if args.progress else {}))
    if args.out:
        # Refuses an existing path rather than replacing whatever is there.
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
