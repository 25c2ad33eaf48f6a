"""Entry point for ``python -m cabstand`` and for ``spark-submit``."""

from cabstand.cli import main

if __name__ == "__main__":
    main()
