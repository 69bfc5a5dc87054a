"""Entry point for ``python -m tallylake.llm``. Exposes the jobs in ``tallylake.llm.commands`` as subcommands."""

from collections.abc import Sequence

from tallylake.cli import build_parser, run
from tallylake.llm.commands import COMMANDS


def main(argv: Sequence[str] | None = None) -> None:
    run(
        build_parser(
            "python -m tallylake.llm",
            "Jobs that prepare a text corpus for training.",
            COMMANDS,
        ),
        argv,
    )


if __name__ == "__main__":
    main()
