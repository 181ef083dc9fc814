"""CLI entry point for `python -m opsmart`, also usable as the `spark-submit` application file."""

from opsmart.cli import main

if __name__ == "__main__":
    main()
