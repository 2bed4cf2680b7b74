"""Entry point for ``python -m speclink`` and ``spark-submit speclink/__main__.py``."""

from speclink.cli import main

if __name__ == "__main__":
    main()
