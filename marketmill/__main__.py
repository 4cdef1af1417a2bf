"""Entry point for `python -m marketmill` and for `spark-submit`."""

from marketmill.cli import main

if __name__ == "__main__":
    main()
