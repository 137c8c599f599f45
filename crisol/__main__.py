"""Entry point for ``python -m crisol`` and for ``spark-submit``."""

from crisol.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
