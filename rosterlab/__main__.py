"""Entry point for `python -m rosterlab` and spark-submit."""

from rosterlab.cli import main

if __name__ == "__main__":
    main()
