"""Run one job over a data folder: ``python -m scoutline <job> <data_dir> [--out PATH] [--show N] [--seasons YEAR ...]``.

Without ``--out`` the first rows are printed; with it the result is written as
parquet to PATH (which must not exist yet). ``--seasons`` chooses the seasons of
the jobs that take them, such as ``curate_rounds`` and ``train_points_model``.
"""

from __future__ import annotations

import argparse
import inspect

from scoutline.plans import exploration, files, forecasting, market_jobs, reports, training
from scoutline.session import get_session


def _is_job(module, name: str) -> bool:
    obj = getattr(module, name)
    if name.startswith("_") or not inspect.isfunction(obj) or obj.__module__ != module.__name__:
        return False
    return list(inspect.signature(obj).parameters) in (["spark", "data_dir"], ["spark", "data_dir", "seasons"])


JOBS = {
    name: getattr(module, name)
    for module in (exploration, reports, files, forecasting, market_jobs, training)
    for name in dir(module)
    if _is_job(module, name)
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scoutline", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--seasons", type=int, nargs="+")
    args = parser.parse_args(argv)
    chosen = {"seasons": tuple(args.seasons)} if args.seasons else {}
    if chosen and "seasons" not in inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} takes no seasons")
    spark = get_session(master=args.master)
    result = JOBS[args.job](spark, args.data_dir, **chosen)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
