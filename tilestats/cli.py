"""Command-line interface with one subcommand per job. Each job's parameters are exposed as its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tilestats.defaults import TYPES, checked_types, checked_years
from tilestats.operators.spatial import CENTRE, CORNER
from tilestats.plans import (
    builds,
    geography,
    incremental,
    intake,
    modelling,
    publishing,
    recovery,
    reports,
    serving,
    studies,
)
from tilestats.schemas import TILE_FILES
from tilestats.session import session_builder
from tilestats.sources.tables import ChosenTables

_JOB_MODULES = (
    intake,
    geography,
    builds,
    incremental,
    recovery,
    serving,
    reports,
    publishing,
    studies,
    modelling,
)

_BOOLEAN_FLAG = {"action": argparse.BooleanOptionalAction}

_OPTIONS = {
    "data_dir": {"help": "folder of the input tables"},
    "target": {"help": "where the job stores its table"},
    "raw": {"help": "folder of the synced raw quarters"},
    "source": {"help": "folder in the publisher's layout to sync from"},
    "downloads": {
        "help": "flat folder of quarterly files to read instead of the table speed_tiles"
    },
    "stored_as": {
        "choices": tuple(TILE_FILES),
        "help": "the type of the means in those quarterly files",
    },
    "landing": {"help": "folder in which Parquet files arrive"},
    "tile_years": {"help": "stored yearly tile table to start from"},
    "published": {"help": "summary CSV to start from"},
    "years": {"type": checked_years, "help": "comma-separated years"},
    "types": {"type": checked_types, "help": "comma-separated connection types"},
    "year": {"type": int},
    "d_type": {"choices": TYPES, "help": "connection type"},
    "region": {"help": "a region, or World"},
    "countries": {"nargs": "+", "metavar": "NAME"},
    "top_n": {"type": int, "help": "length of each list"},
    "zoom": {"type": int},
    "zooms": {"type": int, "nargs": "+", "metavar": "ZOOM"},
    "anchor": {
        "choices": (CORNER, CENTRE),
        "help": "the point by which a tile is placed",
    },
    "weighted": {
        **_BOOLEAN_FLAG,
        "help": "only the mean weighted by population, or only that by tests",
    },
    "dedupe": {
        **_BOOLEAN_FLAG,
        "help": "count a country once, however many features it has",
    },
    "sync": {**_BOOLEAN_FLAG, "help": "run the sync stage"},
    "aggregate": {**_BOOLEAN_FLAG, "help": "run the rollup stage"},
    "batch": {"help": "name under which the delivery is recorded"},
    "since": {"type": int, "help": "first year of arrivals to be merged on its own"},
    "files_per_batch": {"type": int},
    "interval": {
        "help": "keep running, and look for files this often, such as '1 hour'"
    },
    "radius": {"type": float, "help": "in degrees"},
    "slow_kbps": {"type": float, "help": "download speed below which a tile is slow"},
    "min_tests": {"type": int},
    "max_hops": {"type": int},
    "sites": {"type": int, "help": "draws per country"},
    "seed": {"type": int},
    "classes": {"type": int, "help": "number of classes of equal count on a map"},
    "decimals": {"type": int, "help": "decimals in the labels of those classes"},
    "layer": {
        "help": "GeoJSON file or stored boundary table to use instead of district_features"
    },
    "collection": {
        "help": "a GeoJSON FeatureCollection file, or a folder or pattern of several"
    },
    "sheet_bytes": {
        "type": int,
        "help": "about how many bytes of features go into one file",
    },
    "gzip": {**_BOOLEAN_FLAG, "help": "compress the files"},
    "edges": {
        "type": float,
        "nargs": "+",
        "metavar": "MBPS",
        "help": "class edges in rising order",
    },
    "locations": {"help": "Parquet table with the columns lon and lat"},
    "ledger": {
        **_BOOLEAN_FLAG,
        "help": "record which raw rows the tiles hold, as merge-backlog needs it",
    },
    "new_population": {"help": "stored population table to switch to"},
    "commit": {
        "type": int,
        "help": "number of a commit, as list-tile-commits shows it",
    },
    "until": {"type": int, "help": "number of the last commit to take into account"},
    "last": {"type": int, "help": "number of commits to list"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map command names to the public functions in :mod:`tilestats.plans` that take a ``spark`` parameter."""
    return {
        name.replace("_", "-"): function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands. Unknown and abbreviated options are rejected."""
    parser = argparse.ArgumentParser(
        prog="tilestats",
        description="Speed tests on map tiles, weighted by population.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc, allow_abbrev=False
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = _OPTIONS[parameter.name]
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, **option)
            else:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    **option,
                )
        if "data_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--population",
                help="stored population table to use instead of population_tiles",
            )
            command.add_argument(
                "--boundaries",
                help="GeoJSON file or stored table to use instead of boundaries",
            )
        command.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it a few rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on the cluster configured by ``spark-submit``, or locally if there is none."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    if "data_dir" in arguments:
        arguments["data_dir"] = ChosenTables(
            *map(arguments.pop, ("data_dir", "population", "boundaries"))
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tilestats").setLevel(logging.INFO)

    spark = session_builder(f"tilestats {job.__name__}").getOrCreate()
    result_df = job(spark, **arguments)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)
