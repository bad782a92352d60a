"""The entry point for `python -m soundmart` and `spark-submit`."""

from soundmart.cli import main

if __name__ == "__main__":
    main()
