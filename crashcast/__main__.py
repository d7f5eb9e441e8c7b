"""Entry point for ``python -m crashcast`` and for ``spark-submit``."""

from crashcast.cli import main

main()
