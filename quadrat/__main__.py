"""Entry point for ``python -m quadrat`` and ``spark-submit``."""

from quadrat.cli import main

if __name__ == "__main__":
    main()
