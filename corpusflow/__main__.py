"""Entry point for ``python -m corpusflow`` and ``spark-submit``."""

from corpusflow.cli import main

if __name__ == "__main__":
    main()
