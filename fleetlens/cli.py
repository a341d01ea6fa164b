"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from fleetlens.jobs import JOBS
from fleetlens.session import build_session


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "fleetlens",
) -> None:
    options = vars(_build_parser(jobs, program).parse_args(argv))
    job_name, source, master, result_path = map(
        options.pop, ("job", "source", "master", "result")
    )
    config = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result_df = jobs[job_name](
        build_session(f"{program} {job_name}", master, config), source, **options
    )
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)


def _build_parser(
    jobs: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "source", help="a folder of Parquet tables, or catalog:<database>"
    )
    common.add_argument(
        "--result", help="a new folder for the returned rows; default: show some"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    common.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")

    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    default = parameter.default
    if default is parameter.empty:
        return {"required": True}
    if default is None:
        return {}
    if default is False:
        return {"action": "store_true"}
    base_options = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "+", **base_options}
    return {"type": type(default), **base_options}
