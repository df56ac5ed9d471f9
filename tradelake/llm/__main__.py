"""Entry point for ``python -m tradelake.llm`` and ``spark-submit``."""

from tradelake.llm.cli import main

if __name__ == "__main__":
    main()
