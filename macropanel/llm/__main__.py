"""Entry point for ``python -m macropanel.llm <query> --data-dir <folder>``."""

from macropanel.cli import main
from macropanel.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
