"""Entry point for ``python -m notesieve.llm`` and ``spark-submit``."""

from notesieve.llm.cli import main

if __name__ == "__main__":
    main()
