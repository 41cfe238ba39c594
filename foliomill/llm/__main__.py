"""Entry point for ``python -m foliomill.llm JOB --input-dir FOLDER`` and for spark-submit."""

from foliomill.cli import main
from foliomill.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
