"""Entry point for ``python -m selvedge`` and ``spark-submit``."""

from selvedge.cli import main

if __name__ == "__main__":
    main()
