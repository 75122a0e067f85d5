"""Command line: run a sync job or a ready-made query.

    python -m docfold full-load  --catalog /data/catalogue --index /shared/film-index
    python -m docfold refresh    --catalog /data/catalogue --index /shared/film-index
    python -m docfold resume     --catalog /data/catalogue --index /shared/film-index
    python -m docfold sync       --catalog jdbc:postgresql://db/films --index /shared/film-index --server http://search:9200
    python -m docfold links      --catalog /data/catalogue --index /shared/film-index
    python -m docfold query NAME --catalog /data/catalogue --out /shared/reports/NAME

``--catalog`` of the jobs may also be a database, as a JDBC address.  ``--server``
names a search server that gets the documents too.  ``--master`` defaults to the one spark-submit passes (or PySpark's local default).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from docfold.operators.bulk import HttpTransport
from docfold.plans import jobs, queries
from docfold.plans.film_index import FilmIndex
from docfold.session import build_session
from docfold.sources.catalog import Catalog, JdbcCatalog


def _query_names() -> list[str]:
    return sorted(n for n, f in vars(queries).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == queries.__name__)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="docfold", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("full-load", "refresh", "resume", "sync", "links"):
        p = sub.add_parser(name)
        p.add_argument("--catalog", required=True)
        p.add_argument("--index", required=True)
        p.add_argument("--server", help="address of a search server that also gets the documents")
        if name in ("refresh", "sync"):
            p.add_argument("--look-back", type=int, default=0 if name == "refresh" else jobs.LATEST_COMMIT,
                           help="seconds before the last pass to read again")
    q = sub.add_parser("query")
    q.add_argument("name", choices=_query_names())
    q.add_argument("--catalog", required=True)
    q.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if spark is None:
        # Without --master the master comes from spark-submit (or PySpark's local default).
        spark = build_session(master=args.master)
    if args.command == "query":
        getattr(queries, args.name)(spark, args.catalog).write.mode("errorifexists").parquet(args.out)
        return 0
    from_database = args.catalog.startswith("jdbc:")
    cat = JdbcCatalog(spark, args.catalog) if from_database else Catalog(spark, args.catalog)
    server = HttpTransport(args.server) if args.server else None
    index, cursors = FilmIndex(spark, args.index), None if from_database else cat.sync_cursors
    if args.command == "full-load":
        jobs.full_index_load(cat, index, server)
    elif args.command == "resume":
        jobs.resume_interrupted_load(cat, index, server=server)
    elif args.command == "refresh":
        jobs.incremental_refresh(cat, index, cursors, args.look_back, server)
    elif args.command == "sync":
        jobs.search_server_sync(cat, index, server, cursors, args.look_back)
    else:
        jobs.link_edit_refresh(cat, index, cursors, server)
    return 0


if __name__ == "__main__":
    sys.exit(main())
