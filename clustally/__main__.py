"""Entry point for ``python -m clustally`` and ``spark-submit``."""

from clustally.cli import main

if __name__ == "__main__":
    main()
