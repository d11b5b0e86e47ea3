"""Entry point for ``python -m chalkline`` and ``spark-submit``."""

from chalkline.cli import main

if __name__ == "__main__":
    main()
