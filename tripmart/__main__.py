"""Entry point for ``python -m tripmart`` and ``spark-submit``."""

from tripmart.cli import main

if __name__ == "__main__":
    main()
