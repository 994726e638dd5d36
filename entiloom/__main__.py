"""Entry point for ``python -m entiloom`` and for ``spark-submit``."""

from entiloom.cli import main

if __name__ == "__main__":
    main()
