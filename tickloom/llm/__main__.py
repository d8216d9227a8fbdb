"""Run a corpus operator with ``python -m tickloom.llm``, or pass this file to ``spark-submit``."""

from tickloom.llm.cli import main

if __name__ == "__main__":
    main()
