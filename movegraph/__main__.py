"""Run one job over a folder of tables and write its result as Parquet.

    python -m movegraph <job> --data DIR --out PATH [--master local[8]]
    python -m movegraph --list
"""

from __future__ import annotations

import argparse
import inspect

from .plans import adaptive, driving, edges, history, ingest, models, points, stored, streams, travel, trips
from .session import build_session

def _is_job(fn) -> bool:
    if not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "data_dir"] and all(
        p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
    )


JOBS = {
    name: fn
    for module in (edges, ingest, points, trips, travel, driving, adaptive, history, stored, models, streams)
    for name, fn in vars(module).items()
    if not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ and _is_job(fn)
}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="movegraph")
    ap.add_argument("job", nargs="?")
    ap.add_argument("--data")
    ap.add_argument("--out")
    ap.add_argument("--master")
    ap.add_argument("--list", action="store_true")
    a = ap.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(a.master)
    df = JOBS[a.job](spark, a.data)
    df.write.mode("overwrite").parquet(a.out)


if __name__ == "__main__":
    main()
