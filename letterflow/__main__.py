"""Command line: run a job and write its result, or run the scheduled refresh.

    python -m letterflow list
    python -m letterflow run denial_dataset --tables /data/extracts --out /data/out/denials
    python -m letterflow refresh --tables /data/extracts --state /shared/state \\
        --claim-table letters.claim_extract --denial-table letters.denial_letters

``run`` writes the job's result to a new folder (it fails rather than overwrite).
``refresh`` runs both guarded refreshes into catalog tables, or with
``--jdbc-url`` into tables of a database, prints one log line per target and
exits with status 1 if any refresh did not replace its target.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from letterflow import jobs
from letterflow.plans import sync
from letterflow.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "tables_dir"] \
                and not name.startswith("_") and name not in ("claim_sync", "denial_sync", "refresh_all"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="letterflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder with <table>.parquet extracts")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    ref = sub.add_parser("refresh", help="refresh the claim and denial targets")
    ref.add_argument("--tables", required=True)
    ref.add_argument("--state", required=True, help="shared folder for staged extracts")
    ref.add_argument("--claim-table", required=True)
    ref.add_argument("--denial-table", required=True)
    ref.add_argument("--jdbc-url", default=None,
                     help="targets are tables of this database instead of catalog tables")
    ref.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE",
                     help="JDBC connection property, e.g. driver=...; repeatable")
    for p in (run, ref):
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34} {doc[0] if doc else ''}")
        return 0
    logging.basicConfig(level=logging.INFO, format="%(asctime)s  %(name)s  %(message)s")
    spark = build_session(master=args.master)
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.tables)
        writer = df.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
        return 0
    if args.jdbc_url:
        props = dict(p.split("=", 1) for p in args.jdbc_property)
        claim = sync.JdbcTarget(spark, args.jdbc_url, args.claim_table, props)
        denial = sync.JdbcTarget(spark, args.jdbc_url, args.denial_table, props)
    else:
        claim = sync.TableTarget(spark, args.claim_table)
        denial = sync.TableTarget(spark, args.denial_table)
    log, ok = jobs.refresh_all(spark, args.tables, claim, denial, args.state)
    for row in log.collect():
        print(f"{row.Target}: rows={row.Rows} columns={row.Columns} outcome={row.Outcome}")
    return 0 if ok else 1


if __name__ == "__main__":
    sys.exit(main())
