"""Command-line runner for the jobs over a folder of exported tables.

    python -m lakecheck.plans.cli storage-check --export /exports/hms --out /shared/run-1

Each job writes its artifact (where it has one) and its result rows under
``--out``, which must not exist yet. Spark settings come from spark-submit.

With ``--manifest`` (the ``manifest`` folder of an earlier ``manifest`` run), a
check or repair takes only that manifest's tables, or those of one ``--batch``
and ``--stage``.
"""

from __future__ import annotations

import argparse
import os

from lakecheck.operators import latency
from lakecheck.plans import jobs
from lakecheck.plans import over_export as q
from lakecheck.session import get_session
from lakecheck.sources.artifacts import read_artifact
from lakecheck.sources.metastore import Metastore


def _export_inputs(spark, export: str):
    return (Metastore.load(spark, export), q._listing(spark, export), q._log(spark, export),
            q._lake(spark, export))


def run(args: argparse.Namespace) -> None:
    spark = get_session(app_name=f"lakecheck-{args.job}")
    ms, listing, log, lake = _export_inputs(spark, args.export)
    out = args.out.rstrip("/")
    chosen = {"manifest": read_artifact(spark, args.manifest, "manifest") if args.manifest else None,
              "batch": args.batch, "stage": args.stage}
    if args.job == "manifest":
        result = jobs.location_manifest_job(spark, ms, f"{out}/manifest", args.strategy, args.batches,
                                            args.stages, args.database, args.tables)
    elif args.job == "storage-baseline":
        result = jobs.storage_baseline_job(spark, ms, listing, f"{out}/storage_baseline", args.database,
                                           args.tables, **chosen)
    elif args.job == "storage-check":
        jobs.storage_baseline_job(spark, ms, listing, f"{out}/storage_baseline", args.database, args.tables, **chosen)
        result = jobs.storage_catalog_check(spark, ms, listing, f"{out}/storage_baseline",
                                            use_baseline_timestamp=args.use_baseline_timestamp)
    elif args.job == "snapshot-compare":
        cols = q._columns(spark, args.export)
        jobs.snapshot_baseline_job(spark, ms, cols, f"{out}/snapshot_original", args.cutoff_s, args.style)
        jobs.snapshot_baseline_job(spark, Metastore.load(spark, args.export, "restored"), cols,
                                   f"{out}/snapshot_restored", args.cutoff_s, args.style)
        result = jobs.snapshot_compare_job(spark, cols, f"{out}/snapshot_original", f"{out}/snapshot_restored")
    elif args.job == "log-check":
        result = jobs.log_table_check(spark, ms, log, lake, until_ms=args.until_ms,
                                      recovery_path=args.recovery_file, rejects_path=f"{out}/rejects", **chosen)
    elif args.job == "log-differences":
        result = jobs.log_difference_job(ms, log, lake)
    elif args.job == "rebuild":
        result = jobs.catalog_rebuild_job(spark, listing, out)
    elif args.job == "repair":
        result = jobs.partition_repair_job(spark, ms, listing, args.mode, not args.apply, args.database,
                                           args.tables, apply_to="export",
                                           out_path=f"{out}/repaired_partitions", **chosen)
    elif args.job == "latency-report":
        result = latency.latency_report(q._samples(spark, args.export))
    elif args.job == "summary":
        result = jobs.reconciliation_summary(ms, listing, log, lake)
    else:
        raise ValueError(f"unknown job {args.job!r}")
    result.write.mode("errorifexists").parquet(os.path.join(out, "result"))


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="lakecheck")
    p.add_argument("job", choices=["manifest", "storage-baseline", "storage-check", "snapshot-compare",
                                   "log-check", "log-differences", "repair", "rebuild", "latency-report", "summary"])
    p.add_argument("--export", required=True, help="folder of exported tables")
    p.add_argument("--out", required=True, help="new folder for artifacts and results")
    p.add_argument("--database")
    p.add_argument("--tables", help="comma-separated table names")
    p.add_argument("--strategy", default="balanced_by_partition_size")
    p.add_argument("--batches", type=int, default=3)
    p.add_argument("--stages", type=int, default=1)
    p.add_argument("--manifest", help="manifest folder whose tables to take")
    p.add_argument("--batch", type=int, help="take only this batch of the manifest")
    p.add_argument("--stage", type=int, help="take only this stage of the manifest")
    p.add_argument("--use-baseline-timestamp", action="store_true")
    p.add_argument("--cutoff-s", type=int, default=1759276800)
    p.add_argument("--style", default="plain", choices=["plain", "record", "bucketed"])
    p.add_argument("--until-ms", type=int)
    p.add_argument("--recovery-file")
    p.add_argument("--mode", default="add", choices=["add", "sync"])
    p.add_argument("--apply", action="store_true", help="apply the repair (default: dry run)")
    args = p.parse_args(argv)
    if args.manifest is None and (args.batch is not None or args.stage is not None):
        p.error("--batch and --stage need the --manifest they refer to")
    run(args)


if __name__ == "__main__":
    main()
