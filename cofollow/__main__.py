"""Run one job over a data folder and store its result as Parquet.

    python -m cofollow JOB DATA_DIR OUTPUT

``JOB`` is the name of a job function in :mod:`cofollow.jobs` (for example
``who_to_follow``, ``word_count`` or ``streaming_follower_counts``); ``OUTPUT``
must not exist.
"""

from __future__ import annotations

import argparse

from cofollow.jobs import files, graph, incremental, recommender, streams, text

MODULES = (graph, files, text, recommender, incremental, streams)


def find_job(name: str):
    """The job function called ``name``."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and job.__module__ == module.__name__:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a cofollow job and store its result as Parquet.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    from cofollow.session import get_session

    spark = get_session(f"cofollow-{args.job}")
    find_job(args.job)(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
