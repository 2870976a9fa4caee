"""Entry point for ``python -m textduet`` and ``spark-submit``."""

from textduet.cli import main

if __name__ == "__main__":
    main()
