"""Entry point for ``python -m farmcredit`` and ``spark-submit``."""

from farmcredit.cli import main

if __name__ == "__main__":
    main()
