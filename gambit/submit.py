"""Jobs for spark-submit.

    spark-submit gambit/submit.py report --exports <table> --out <folder>
    spark-submit gambit/submit.py refresh --feed <folder or pattern> --out <folder> [--once]
    spark-submit gambit/submit.py follow --captures <folder or pattern> --out <folder> [--once]
"""

from __future__ import annotations

import argparse

from gambit.plans.jobs import batch_status_report
from gambit.session import build_session, new_run_folder
from gambit.sources.captures import CAPTURE_SCHEMA, ingest_landed_captures
from gambit.streaming.feed_stream import DEFAULT_TRIGGER, ENVELOPE_SCHEMA, start_refresh_stats_stream, stream_parquet


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(dest="job", required=True)
    report = jobs.add_parser("report", help="games per status and average moves of exported games, as JSON")
    report.add_argument("--exports", required=True, help="Parquet table with export_id and line")
    refresh = jobs.add_parser("refresh", help="keep player and game statistics current from arriving messages")
    refresh.add_argument("--feed", required=True, help="where Parquet files of messages arrive")
    follow = jobs.add_parser("follow", help="keep the same statistics current from capture files as they land")
    follow.add_argument("--captures", required=True, help="where Parquet files of captures land")
    for job in (refresh, follow):
        job.add_argument("--once", action="store_true", help="stop when all that has arrived is read")
        job.add_argument("--every", default=DEFAULT_TRIGGER, help="time between refreshes")
    for job in (report, refresh, follow):
        job.add_argument("--out", required=True, help="folder for the results")
    given = parser.parse_args(arguments)

    spark = build_session(f"gambit-{given.job}")
    if given.job == "report":
        batch_status_report(spark.read.parquet(given.exports), given.out, new_run_folder(spark, "exports"))
    else:
        if given.job == "refresh":
            messages = stream_parquet(spark, given.feed, ENVELOPE_SCHEMA)
        else:
            messages = ingest_landed_captures(stream_parquet(spark, given.captures, CAPTURE_SCHEMA))
        query = start_refresh_stats_stream(messages, given.out, given.every, available_now=given.once)
        # Without an end, the job fails as soon as one of its queries does.
        query.awaitTermination() if given.once else spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
