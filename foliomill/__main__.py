"""Entry point for ``python -m foliomill`` and for spark-submit."""

from foliomill.cli import main

if __name__ == "__main__":
    main()
