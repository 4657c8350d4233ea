"""CLI entry point for the corpus operators: ``python -m lakeworks.llm GROUP NAME ...``."""

from lakeworks.cli import main
from lakeworks.llm import commands, queries

GROUPS = {
    "corpus": ("Corpus jobs that write files or keep state.", [commands]),
    "query": ("Each corpus operator on a folder of Parquet tables.", [queries]),
}

if __name__ == "__main__":
    main(groups=GROUPS)
