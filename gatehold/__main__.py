"""Entry point for ``python -m gatehold`` and ``spark-submit``."""

from gatehold.cli import main

if __name__ == "__main__":
    main()
