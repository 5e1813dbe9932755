"""Command-line entry point for scheduled runs.

    python -m lakeward reconcile --landed DIR --state DIR [--snapshot S] [--tables-only]
                                 [--clusters lkc-1,lkc-2]
    python -m lakeward tags --landed DIR --state DIR [--snapshot S]
    python -m lakeward history --landed DIR --state DIR
    python -m lakeward stream --landed DIR --marks PATTERN --state DIR [--every "5 minutes"]
    python -m lakeward arrivals --landed DIR --pages PATTERN --state DIR [--every "1 minute"]
    python -m lakeward hand-over --landed DIR --state DIR
    python -m lakeward recover-keys --landed DIR --state DIR [--form document]
    python -m lakeward verify --landed DIR [--snapshot S]

``--landed`` is the folder of landed tables (``<table>.parquet``); ``--state``
the folder that receives committed versions.  On a cluster, set
``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakeward.jobs import history
from lakeward.jobs import reconcile as J
from lakeward.jobs.hand_over import hand_over_registrations
from lakeward.jobs.recover_keys import recover_owned_keys
from lakeward.jobs.state import StateStore
from lakeward.plans.snapshot import MANIFEST_FORMS
from lakeward.sources.landed import load_landed
from lakeward.streaming.arrivals import run_arrivals
from lakeward.streaming.stream import run_stream


def _landed(spark: SparkSession, args):
    landed = load_landed(spark, args.landed)
    if getattr(args, "clusters", None):
        wanted = [c for c in args.clusters.split(",") if c]
        landed = landed.replace(scopes=landed.scopes.filter(F.col("cluster_id").isin(wanted)))
    if getattr(args, "state", None) and args.command in ("reconcile", "tags", "hand-over", "recover-keys"):
        store = StateStore(spark, args.state)
        state = store.latest()
        if state:
            landed = store.state_of(state[1], landed)
    return landed


def _folder_above(path: str) -> str | None:
    """The folder that a file pattern lies in; None for a plain folder."""
    return os.path.dirname(path.rstrip("/")) if any(ch in path for ch in "*?[") else None


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="lakeward")
    sub = ap.add_subparsers(dest="command", required=True)
    for name in ("reconcile", "tags", "history", "stream", "arrivals", "hand-over", "recover-keys", "verify"):
        p = sub.add_parser(name)
        p.add_argument("--landed", required=True)
        if name != "verify":
            p.add_argument("--state", required=True)
        if name in ("reconcile", "tags", "verify"):
            p.add_argument("--snapshot", type=int)
        if name == "reconcile":
            p.add_argument("--tables-only", action="store_true")
            p.add_argument("--clusters")
        if name == "recover-keys":
            p.add_argument("--form", choices=MANIFEST_FORMS, default="property")
        if name in ("stream", "arrivals"):
            p.add_argument("--marks" if name == "stream" else "--pages", required=True)
            p.add_argument("--every")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"lakeward-{args.command}").getOrCreate()
    landed = _landed(spark, args)
    if args.command == "reconcile":
        out = J.reconcile(landed, args.state, args.snapshot, sync_tags=not args.tables_only)
    elif args.command == "tags":
        store, version = StateStore(spark, args.state), J.commit_tags(landed, args.state, args.snapshot)
        store.read(version, "report").show(truncate=False)
        failed = store.read(version, "failed_scopes")
        if not failed.isEmpty():
            failed.show(truncate=False)
            raise SystemExit("the governance listings of these scopes are not whole; their tags are unchanged")
        return
    elif args.command == "history":
        out = history.reconcile_history(landed, args.state)
    elif args.command == "hand-over":
        out = hand_over_registrations(landed, args.state)
    elif args.command == "recover-keys":
        out = recover_owned_keys(landed, args.state, args.form)
    elif args.command == "arrivals":
        run_arrivals(landed, args.pages, args.state, processing_time=args.every, base_path=_folder_above(args.pages)).awaitTermination()
        return
    elif args.command == "verify":
        out = J.verify_converged(landed, args.snapshot)
    else:
        q = run_stream(landed, args.marks, args.state, available_now=not args.every, processing_time=args.every,
                       base_path=_folder_above(args.marks),
                       reload=lambda: _landed(spark, args))
        q.awaitTermination()
        return
    out.show(truncate=False)


if __name__ == "__main__":
    main()
