"""Run one text query on a directory of Parquet tables: ``python -m starmatch.llm QUERY TABLES OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from starmatch.llm import queries
from starmatch.session import build_session
from starmatch.sources.store import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "starmatch.llm", description="Prints the folder that holds the result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("sf_dir", metavar="tables")
            subparser.add_argument("output")
            for option in list(inspect.signature(query).parameters)[2:]:
                subparser.add_argument(f"--{option}".replace("_", "-"))
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_table = StoredTable(build_session(), options.pop("output"))
    output_table.replace(query(output_table.spark, **options))
    print(output_table.folder.current())


if __name__ == "__main__":
    main()
