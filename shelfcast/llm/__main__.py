"""Run a training-data operator on an input directory. See ``python -m shelfcast.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from shelfcast.llm import queries
from shelfcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected function from ``queries`` and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm", description="Training data for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        parameters = inspect.signature(query).parameters
        if query is queries.read_table or "data_dir" not in parameters:
            continue
        command = subparsers.add_parser(
            name.replace("_", "-"), help=inspect.getdoc(query)
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            metavar="DIR",
            help="folder of input tables",
        )
        command.add_argument(
            "--result", required=True, metavar="DIR", help="new folder for the result"
        )
        if "output_dir" in parameters:
            command.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                metavar="DIR",
                help="folder to store in",
            )
        if "tokenizer_dir" in parameters:
            command.add_argument(
                "--tokenizer-dir",
                metavar="DIR",
                help="tokenizer files (default: $TOKENIZER_DIR)",
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    result_dir = options.pop("result")
    query(build_session(), **options).write.parquet(result_dir)


if __name__ == "__main__":
    main()
