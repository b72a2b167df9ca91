"""CLI entry point for `python -m moodmarket` and `spark-submit`."""

from moodmarket.cli import main

if __name__ == "__main__":
    main()
