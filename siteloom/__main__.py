"""Entry point for ``python -m siteloom`` and for ``spark-submit``."""

from siteloom.cli import main

if __name__ == "__main__":
    main()
