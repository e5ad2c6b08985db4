"""Entry point for ``python -m uncapped`` and ``spark-submit``."""

from uncapped.cli import main

if __name__ == "__main__":
    main()
