"""Entry point for ``python -m fleetspark`` and ``spark-submit``."""

from fleetspark.cli import main

if __name__ == "__main__":
    main()
