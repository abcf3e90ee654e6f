"""CLI entry point for `python -m garimpo` and `spark-submit`."""

from garimpo.cli import main

if __name__ == "__main__":
    main()
