"""The entry point for ``python -m aislemap`` and ``spark-submit``."""

from aislemap.cli import main

if __name__ == "__main__":
    main()
