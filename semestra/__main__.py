"""Entry point for ``python -m semestra`` and ``spark-submit``."""

from semestra.cli import main

if __name__ == "__main__":
    main()
