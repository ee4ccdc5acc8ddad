"""Entry point for ``python -m funnelcast`` and ``spark-submit``."""

from funnelcast.cli import main

if __name__ == "__main__":
    main()
