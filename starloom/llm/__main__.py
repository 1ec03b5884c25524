"""CLI entry point. Run ``python -m starloom.llm --help`` to list the commands."""

from starloom.llm.cli import main

if __name__ == "__main__":
    main()
