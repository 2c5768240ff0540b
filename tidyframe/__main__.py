"""Run the clean-up job from the command line.

    python -m tidyframe --parquet /data/bank_txn.parquet --table bank_txn \
        --format parquet --out /shared/jobs/bank_txn [--partition-by Year]

    python -m tidyframe --dialect postgresql --host db --database bank \
        --user etl --password-env DB_PASSWORD --table banking.transactions \
        --format csv --out /shared/jobs/transactions [--parallel 8]

Prints the execution report; the exit status is 0 on success and 1 when the
job reports a failure.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tidyframe.plans.job import REPORT_SCHEMA, run_job
from tidyframe.sources import jdbc


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="tidyframe", description=__doc__.splitlines()[0])
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--parquet", help="Parquet dataset to clean")
    src.add_argument("--dialect", help="postgresql or sqlserver")
    p.add_argument("--host", default="localhost")
    p.add_argument("--port", type=int)
    p.add_argument("--database")
    p.add_argument("--user")
    p.add_argument("--password-env", help="environment variable holding the database password")
    p.add_argument("--no-encrypt", action="store_true", help="SQL Server: do not encrypt the connection")
    p.add_argument("--trust-server-certificate", action="store_true", help="SQL Server: accept a self-signed certificate")
    p.add_argument("--parallel", type=int, default=0, help="parallel JDBC range reads (0: one read)")
    p.add_argument("--table", required=True, help="table name, used for report names")
    p.add_argument("--format", default="csv", help="csv, parquet or avro")
    p.add_argument("--out", required=True, help="folder for output and reports")
    p.add_argument("--partition-by", default=None)
    p.add_argument("--fold-case-first", action="store_true", help="upper-case currency text before stripping it, so lower-case codes survive")
    p.add_argument("--keep-numeric", action="store_true", help="keep numeric amounts as numbers")
    args = p.parse_args(argv)

    # A batch job needs no web UI; spark-submit --conf spark.ui.enabled=true turns it back on.
    builder = SparkSession.builder.appName("tidyframe")
    if not SparkConf().contains("spark.ui.enabled"):
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.parquet:

        def source():
            return spark.read.parquet(args.parquet)

    else:
        security = {"encrypt": not args.no_encrypt, "trust_server_certificate": args.trust_server_certificate} if args.dialect == "sqlserver" else {}
        password = os.environ.get(args.password_env, "") if args.password_env else ""

        def source():
            conn = jdbc.connector_for(args.dialect, args.host, args.database, args.user, password, args.port, **security)
            if args.parallel > 0:
                return jdbc.read_partitioned(spark, conn, args.table, args.parallel)
            return jdbc.read_table(spark, conn, args.table)

    options = {"fold_case_first": args.fold_case_first, "keep_numeric": args.keep_numeric}
    row = run_job(spark, source, args.table, args.format, args.out, args.partition_by or None, **options).first()
    for field in REPORT_SCHEMA.fields:
        print(f"{field.name}: {row[field.name]}")
    return 0 if row["connection_status"] == "Success" else 1


if __name__ == "__main__":
    sys.exit(main())
