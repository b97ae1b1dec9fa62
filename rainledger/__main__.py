"""Entry point for ``python -m rainledger`` and ``spark-submit``."""

from rainledger.cli import main

if __name__ == "__main__":
    main()
