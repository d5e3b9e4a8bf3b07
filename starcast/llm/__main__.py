"""CLI for the corpus queries: `python -m starcast.llm QUERY DATA_DIR`."""

from starcast.cli import main
from starcast.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
