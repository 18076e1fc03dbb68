"""Entry point for ``python -m notesieve`` and ``spark-submit``."""

from notesieve.cli import main

if __name__ == "__main__":
    main()
