"""Entry point for `python -m annalake` and spark-submit."""

from annalake.cli import main

if __name__ == "__main__":
    main()
