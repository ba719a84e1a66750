"""Entry point for ``python -m shopclock`` and for ``spark-submit``."""

from shopclock.cli import main

if __name__ == "__main__":
    main()
