"""Entry point for ``python -m shopstrata`` and ``spark-submit``."""

from shopstrata.cli import main

if __name__ == "__main__":
    main()
