"""Entry point for `python -m oddslens` and for spark-submit."""

from oddslens.cli import main

if __name__ == "__main__":
    main()
